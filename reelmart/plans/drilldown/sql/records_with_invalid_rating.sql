SELECT row_ord, source_id, rating FROM catalog_titles WHERE NOT (${rating_is_valid})
