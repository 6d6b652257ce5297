SELECT lookup_key, actors FROM (${build_lookup_requests}) ANTI JOIN name_replies USING (lookup_key)
