SELECT row_ord, source_id, duration FROM catalog_titles WHERE NOT (${duration_is_valid})
