WITH ruled AS (
    SELECT c.seq, c.ts_ms, c.after, r.seq AS rule_seq, r.op AS rule_op, r.sink_table, r.sink_columns
    FROM db_changes c
    JOIN ${rule_changes} r
      ON r.kind = 'fact' AND r.source_table = c.source['table'] AND r.source_type = c.op AND r.ts_ms <= c.ts_ms
    WHERE c.after IS NOT NULL AND NOT starts_with(c.op, 'bootstrap-')
    QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY r.ts_ms DESC, r.seq DESC) = 1)
SELECT seq, rule_seq, sink_table,
       coalesce(array_to_string(
           list_sort([k FOR k IN map_keys(after) IF list_contains(string_split(sink_columns, ','), k)]), ','),
           '') AS kept_columns,
       ts_ms
FROM ruled
WHERE rule_op <> 'd' AND sink_table IS NOT NULL
