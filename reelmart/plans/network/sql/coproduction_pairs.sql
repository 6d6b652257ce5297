WITH made AS (
    SELECT *, count(*) OVER (PARTITION BY country_id) AS titles
    FROM (SELECT DISTINCT show_id, country_id FROM star_facts WHERE show_id IS NOT NULL)
    JOIN star_countries USING (country_id)
)
SELECT a.country_id AS country_a, b.country_id AS country_b, a.country AS name_a, b.country AS name_b,
       count(*) AS shared_titles,
       count(*) / any_value(a.titles) AS share_of_a,
       count(*) / any_value(b.titles) AS share_of_b
FROM made AS a
JOIN made AS b ON a.show_id = b.show_id AND a.country_id < b.country_id
GROUP BY ALL
