SELECT check_name, bad_text, bad_key, count(*) AS offenders, min(row_id) AS first_row_id
FROM (${strict_findings})
GROUP BY ALL
