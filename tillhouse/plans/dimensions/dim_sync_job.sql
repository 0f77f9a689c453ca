WITH routed AS (
    SELECT r.sink_table, r.sink_columns, c.op, c.after, row_number() OVER (ORDER BY c.ts_ms, c.seq) AS step,
           if(c.op = 'd', c.before[r.sink_row_key], c.after[r.sink_row_key]) AS row_key
    FROM db_changes c JOIN ${final_rules} r ON r.kind = 'dim' AND r.source_table = c.source['table']
    WHERE c.source['db'] = 'shop' AND c.op IN ('r', 'c', 'u', 'd')),
surviving AS (
    SELECT *, unnest(map_entries(after)) AS entry
    FROM routed w
    WHERE row_key IS NOT NULL AND NOT EXISTS (
        FROM routed d WHERE d.op = 'd' AND d.sink_table = w.sink_table AND d.row_key = w.row_key AND d.step >= w.step))
SELECT sink_table, row_key, entry.key AS column_name, arg_max(entry.value, step) AS column_value
FROM surviving
WHERE entry.value <> '' AND list_contains(string_split(sink_columns, ','), entry.key)
GROUP BY ALL
