SELECT * FROM (${additions_by_month}) ORDER BY num_releases DESC, month NULLS LAST LIMIT 1
