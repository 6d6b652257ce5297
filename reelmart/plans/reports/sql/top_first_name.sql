SELECT first_name, count(*) AS frequency
FROM star_actors
GROUP BY ALL
ORDER BY frequency DESC, first_name NULLS LAST
LIMIT 1
