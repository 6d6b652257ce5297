WITH counted AS (
    SELECT show_id, title_type, date_trunc('month', date_added)::DATE AS month_start
    FROM star_titles
    WHERE title_type IN ('Movie', 'TV Show')
),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM counted
),
series AS (
    SELECT title_type, month_start, count(show_id) AS added
    FROM (SELECT unnest(['Movie', 'TV Show']) AS title_type, month_start FROM months)
    LEFT JOIN counted USING (title_type, month_start)
    GROUP BY ALL
)
SELECT *,
       sum(added) OVER so_far::BIGINT AS catalog_size,
       lag(added, 12) OVER so_far AS added_year_before
FROM series
WINDOW so_far AS (PARTITION BY title_type ORDER BY month_start)
