WITH files AS (SELECT *, if(verdict = 'ok', data_records, NULL) AS counted FROM (${parsed_files}))
SELECT file_id, verdict,
       len(counted) AS records,
       len(list_filter(counted, lambda cells: len(cells) < len(header))) AS short_records,
       len(list_filter(counted, lambda cells: len(cells) > len(header))) AS wide_records,
       (SELECT min(file_id) FROM catalog_files WHERE content = f.content AND file_id < f.file_id)
           AS copy_of
FROM files AS f
