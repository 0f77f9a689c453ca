WITH timed AS (
    SELECT line,
           CASE WHEN j IS NULL THEN NULL
                WHEN coalesce(json_type(j, '$.ts'), 'NULL') = 'NULL' THEN 0
                WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.ts' AS BIGINT) END AS ts
    FROM ${checked_log_lines}
    WHERE line IS NOT NULL)
SELECT coalesce('day=' || strftime(epoch_ms(if(ts < 10000000000, ts * 1000, ts)), '%Y%m%d'), 'error_bucket') AS bucket,
       count(*) AS line_count, sum(length(line))::BIGINT AS char_count
FROM timed
GROUP BY ALL
