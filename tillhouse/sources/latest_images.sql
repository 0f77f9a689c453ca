-- The last image of each source row in change order.
SELECT source['table'] AS source_table, after['id'] AS id, after AS image, ts_ms, seq
FROM db_changes
WHERE op <> 'd' AND after['id'] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source['table'], after['id'] ORDER BY ts_ms DESC, seq DESC) = 1
