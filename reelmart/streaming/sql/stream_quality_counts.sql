SELECT exported_at::DATE AS export_day,
       count(*) AS records,
       count(*) FILTER (NOT (${duration_is_valid})) AS invalid_durations,
       count(*) FILTER (NOT (${rating_is_valid})) AS invalid_ratings,
       count(*) FILTER (row_ord IN (SELECT row_ord FROM (${incomplete_records}))) AS incomplete
FROM catalog_titles
GROUP BY export_day
