(
    SELECT 'first_name' AS question, first_name AS answer, count(*)::DOUBLE AS amount
    FROM star_actors WHERE first_name IS NOT NULL GROUP BY ALL ORDER BY amount DESC, answer LIMIT 1
)
UNION ALL SELECT 'release_gap', title, time_interval FROM (${longest_release_gap})
UNION ALL (
    SELECT 'month', month::VARCHAR, num_releases
    FROM (${additions_by_month}) WHERE month IS NOT NULL ORDER BY num_releases DESC, month LIMIT 1
)
UNION ALL SELECT 'tv_growth', year::VARCHAR, percent_increase FROM (${exact_peak_tv_growth})
UNION ALL SELECT DISTINCT 'costar', concat(first_name, ' ', last_name), NULL FROM (${ensemble_costars})
