WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_ord) - 1 AS show_id,
           -- The cells that the old loader read as missing.
           ['', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS tokens
    FROM catalog_titles
),
titles AS (
    SELECT show_id, title,
           len(list_filter(
               [title_type, title, director, cast_names, country, date_added, rating, duration, listed_in, description],
               lambda cell: list_contains(tokens, cell)
           ))::INT AS nulled_cells,
           -- A missing-value text is one entry, as null is, so a record has equally many facts in both loads.
           coalesce(len(string_split(listed_in, ', ')), 1) * coalesce(len(string_split(country, ', ')), 1)
               * coalesce(len(string_split(cast_names, ', ')), 1) AS standard_facts,
           if(NOT list_contains(tokens, title), max(show_id) OVER (PARTITION BY title), NULL) AS legacy_id
    FROM numbered
)
SELECT * EXCLUDE (legacy_id),
       (SELECT coalesce(sum(standard_facts), 0)::BIGINT FROM titles WHERE legacy_id = t.show_id) AS legacy_facts
FROM titles AS t
WHERE nulled_cells > 0 OR standard_facts <> legacy_facts
