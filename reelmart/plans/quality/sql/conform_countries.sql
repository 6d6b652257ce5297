WITH named AS (
    SELECT country_id,
           first(country_id) OVER spellings AS canonical_id,
           first(trim(country, ' ,')) OVER spellings AS canonical_name
    FROM star_countries
    WHERE trim(country, ' ,') <> ''
    WINDOW spellings AS (PARTITION BY lower(trim(country, ' ,')) ORDER BY country_id)
),
counts AS (
    SELECT canonical_id, count(DISTINCT show_id) AS titles
    FROM named LEFT JOIN star_facts USING (country_id)
    GROUP BY ALL
)
SELECT country_id, canonical_id, canonical_name, titles
FROM star_countries
LEFT JOIN named USING (country_id)
LEFT JOIN counts USING (canonical_id)
