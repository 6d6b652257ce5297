SELECT row_id AS show_id, bad_text AS rating
FROM (${audit_invalid_data})
WHERE check_name = 'rating'
