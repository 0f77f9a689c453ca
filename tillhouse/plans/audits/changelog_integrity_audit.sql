WITH messages AS (
    SELECT source['table'] AS source_table, if(op = 'd', before['id'], after['id']) AS row_id, op, ts_ms,
           coalesce(list_sort([e FOR e IN map_entries(before) IF e.value IS NOT NULL]), []) AS old_image,
           coalesce(list_sort([e FOR e IN map_entries(after) IF e.value IS NOT NULL]), []) AS new_image,
           min(seq) AS seq, count(*) AS copies
    FROM db_changes
    WHERE source['db'] = 'shop' AND op IN ('r', 'c', 'u', 'd') AND source_table IS NOT NULL AND row_id IS NOT NULL
    GROUP BY ALL),
paired AS (
    SELECT *, op IN ('u', 'd') AS continues, lag(op, 1, 'd') OVER w = 'd' AS starts_anew,
           lag(new_image) OVER w AS image_before, lag(seq) OVER w AS seq_before
    FROM messages
    WINDOW w AS (PARTITION BY source_table, row_id ORDER BY ts_ms, seq))
SELECT source_table, sum(copies)::BIGINT AS message_count, sum(copies - 1)::BIGINT AS repeat_count,
       count(*) FILTER (continues AND starts_anew) AS orphan_count,
       count(*) FILTER (continues AND NOT starts_anew AND old_image <> image_before) AS mismatch_count,
       count(*) FILTER (seq < seq_before) AS overtaken_count
FROM paired
GROUP BY source_table
