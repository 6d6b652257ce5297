SELECT 'dim_title' AS table_name, 'loaded' AS outcome, count(*) AS row_count FROM catalog_titles
UNION ALL SELECT 'dim_genre', 'loaded', count(*) FROM (${build_dim_genre})
UNION ALL SELECT 'dim_country', 'loaded', count(*) FROM (${build_dim_country})
UNION ALL SELECT 'dim_actor', 'loaded', count(*) FROM (${build_dim_actor})
UNION ALL SELECT 'fact_title', 'loaded', count(*) FROM (${build_fact_title})
