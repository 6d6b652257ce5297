SELECT gender,
       row_number() OVER (PARTITION BY gender ORDER BY count(*) DESC, first_name)::INT AS place,
       first_name,
       count(*) AS frequency,
       count(*) / sum(count(*)) OVER (PARTITION BY gender) AS share
FROM star_actors
WHERE first_name <> ''
GROUP BY gender, first_name
QUALIFY place <= 10
