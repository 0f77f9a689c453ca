WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY ts_ms, seq) AS step
    FROM ${rule_changes} WHERE kind = 'dim' AND source_table IS NOT NULL),
replayed AS (
    SELECT DISTINCT source_table, 0::BIGINT AS step, NULL::BIGINT AS since_ms FROM steps
    UNION ALL
    SELECT s.source_table, s.step, CASE s.op WHEN 'd' THEN NULL WHEN 'u' THEN s.ts_ms ELSE coalesce(r.since_ms, s.ts_ms) END
    FROM replayed r JOIN steps s ON s.source_table = r.source_table AND s.step = r.step + 1),
states AS (
    FROM steps JOIN replayed USING (source_table, step) QUALIFY step = max(step) OVER (PARTITION BY source_table)),
last_messages AS (
    SELECT s.source_table, c.op, c.ts_ms, if(c.op = 'd', c.before[s.sink_row_key], c.after[s.sink_row_key]) AS row_key
    FROM db_changes c JOIN states s ON s.source_table = c.source['table']
    WHERE c.source['db'] = 'shop' AND c.op IN ('r', 'c', 'u', 'd') AND row_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.source_table, row_key ORDER BY c.ts_ms DESC, c.seq DESC) = 1)
SELECT source_table, sink_table, op <> 'd' AS live, since_ms,
       (SELECT count(*) FROM last_messages m
        WHERE m.source_table = s.source_table AND m.op <> 'd' AND m.ts_ms >= s.since_ms) AS row_count
FROM states s
