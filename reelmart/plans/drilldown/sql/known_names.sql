SELECT full_name FROM star_actors
UNION
SELECT unnest(string_split(coalesce(cast_names, ''), ', ')) FROM catalog_titles
