WITH messages AS (SELECT source['table'] AS source_table, ts_ms // 86400000 AS day_no, seq FROM db_changes),
calendar AS (
    SELECT source_table, unnest((SELECT range(min(day_no), max(day_no) + 1) FROM messages)) AS day_no
    FROM (SELECT DISTINCT source_table FROM messages WHERE source_table IS NOT NULL))
SELECT source_table, strftime(epoch_ms(day_no * 86400000), '%Y%m%d')::INT AS day_id,
       count(seq) AS message_count, count(seq) = 0 AS is_gap
FROM calendar LEFT JOIN messages USING (source_table, day_no)
GROUP BY ALL
