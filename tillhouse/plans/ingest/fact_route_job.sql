WITH routed AS (
    SELECT c.seq, c.ts_ms, c.after, r.sink_table, r.sink_columns
    FROM db_changes c
    JOIN ${final_rules} r ON r.kind = 'fact' AND r.source_table = c.source['table'] AND r.source_type = c.op
    WHERE c.after IS NOT NULL AND NOT starts_with(c.op, 'bootstrap-'))
SELECT seq, entry.key AS column_name, entry.value AS column_value, sink_table
FROM (SELECT *, unnest(map_entries(after)) AS entry FROM routed)
WHERE entry.key <> 'ts_ms' AND list_contains(string_split(sink_columns, ','), entry.key)
UNION ALL
SELECT seq, 'ts_ms', ts_ms::VARCHAR, sink_table FROM routed
