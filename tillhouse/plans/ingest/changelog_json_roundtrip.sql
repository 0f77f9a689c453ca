SELECT source['db'] AS source_db, source['table'] AS source_table, op,
       count(*) AS message_count, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       coalesce(sum(list_count(map_values(before))), 0)::BIGINT AS before_values,
       coalesce(sum(list_count(map_values(after))), 0)::BIGINT AS after_values,
       coalesce(sum(list_sum([length(v) FOR v IN map_values(after)])), 0)::BIGINT AS after_chars
FROM db_changes
WHERE NOT starts_with(op, 'bootstrap-')
GROUP BY ALL
