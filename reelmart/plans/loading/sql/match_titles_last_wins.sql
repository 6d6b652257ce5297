SELECT row_ord, title, max(show_id) AS show_id, count(show_id) AS candidates
FROM catalog_titles
LEFT JOIN star_titles USING (title)
GROUP BY ALL
