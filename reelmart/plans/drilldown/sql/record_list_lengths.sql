SELECT row_ord,
       coalesce(len(string_split(listed_in, ', ')), 1)::INT AS genre_entries,
       coalesce(len(string_split(country, ', ')), 1)::INT AS country_entries,
       coalesce(len(string_split(cast_names, ', ')), 1)::INT AS actor_entries
FROM catalog_titles
