WITH sorted AS (
    SELECT title_type, year_added, list(time_interval ORDER BY time_interval) AS gaps
    FROM star_titles JOIN (${title_dates}) USING (show_id)
    WHERE time_interval IS NOT NULL
    GROUP BY ALL
)
SELECT title_type, year_added, len(gaps) AS titles,
       gaps[(50 * titles + 99) // 100] AS p50,
       gaps[(90 * titles + 99) // 100] AS p90,
       gaps[(99 * titles + 99) // 100] AS p99,
       gaps[-1] AS max_gap
FROM sorted
