SELECT year, percent_whole AS percent_increase
FROM (${tv_growth_series})
ORDER BY percent_whole DESC, year
LIMIT 1
