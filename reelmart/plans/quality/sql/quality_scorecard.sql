WITH counts (check_name, checked, offenders) AS (
    SELECT 'invalid_duration', count(*), (SELECT count(*) FROM (${invalid_duration})) FROM star_titles
    UNION ALL
    SELECT 'invalid_rating', count(*), (SELECT count(*) FROM (${invalid_rating})) FROM star_titles
    UNION ALL
    SELECT 'missing_title', count(*), (SELECT count(*) FROM (${missing_title})) FROM star_titles
    UNION ALL
    SELECT 'orphan_show', count(*), (SELECT count(*) FROM (${orphan_show})) FROM star_facts
    UNION ALL
    SELECT 'orphan_actor', count(*), (SELECT count(*) FROM (${orphan_actor})) FROM star_facts
    UNION ALL
    SELECT 'orphan_genre', count(*), (SELECT count(*) FROM (${orphan_genre})) FROM star_facts
    UNION ALL
    SELECT 'orphan_country', count(*), (SELECT count(*) FROM (${orphan_country})) FROM star_facts
    UNION ALL
    SELECT 'missing_fact', count(*), (SELECT count(*) FROM (${missing_fact})) FROM star_facts
    UNION ALL
    SELECT 'missing_actor', count(*), (SELECT count(*) FROM (${missing_actor})) FROM star_actors
    UNION ALL
    SELECT 'missing_genre', count(*), (SELECT count(*) FROM (${missing_genre})) FROM star_genres
    UNION ALL
    SELECT 'missing_country', count(*), (SELECT count(*) FROM (${missing_country})) FROM star_countries
)
SELECT *, offenders / nullif(checked, 0) AS offender_rate FROM counts
