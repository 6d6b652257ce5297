SELECT date_trunc('month', parsed_date)::DATE AS month_start, count(*) AS titles
FROM (${record_dates})
SEMI JOIN (${latest_catalog_rows}) USING (row_ord)
GROUP BY ALL
