SELECT CASE list_name WHEN 'listed_in' THEN 'genre' WHEN 'country' THEN 'country' ELSE 'actor' END
           AS dimension,
       member_id, member_name, is_new
FROM (${merged_members})
