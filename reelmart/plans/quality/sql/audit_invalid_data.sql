SELECT * FROM (${strict_findings}) WHERE bad_text IS NOT NULL OR bad_key IS NOT NULL
