SELECT sink_table, row_key, entry.key AS column_name,
       arg_max(coalesce(entry.value, 'null'), (ts_ms, seq)) AS column_value
FROM (SELECT r.sink_table, md5(c.after[r.sink_row_key]) AS row_key, c.ts_ms, c.seq, unnest(map_entries(c.after)) AS entry
      FROM db_changes c JOIN ${final_rules} r ON r.kind = 'dim' AND r.source_table = c.source['table']
      WHERE c.op <> 'd')
WHERE row_key IS NOT NULL
GROUP BY ALL
