SELECT show_id, title, max(show_id) OVER copies AS keep_show_id, count(*) OVER copies AS group_size
FROM star_titles
WHERE trim(title, ' ') <> ''
WINDOW copies AS (
    PARTITION BY regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g'),
                 title_type, release_year, director
)
QUALIFY group_size > 1
