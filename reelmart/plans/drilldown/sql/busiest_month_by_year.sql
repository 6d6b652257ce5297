SELECT year_added, first(month_added ORDER BY titles DESC, month_added) AS month
FROM (SELECT year_added, month_added, count(*) AS titles FROM (${title_dates}) GROUP BY ALL)
WHERE year_added IS NOT NULL
GROUP BY ALL
