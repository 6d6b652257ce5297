-- A copy has the sizes of the stored star, wherever it is written.
SELECT *, 'loaded' AS outcome FROM (${create_star_tables})
