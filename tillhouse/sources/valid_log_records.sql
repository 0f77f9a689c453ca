-- The app log lines that are a JSON object with a device id and a 13-digit time.
SELECT seq, arrived_at, line, j, j ->> '$.common.mid' AS mid, CAST(j ->> '$.ts' AS BIGINT) AS ts,
       coalesce(json_type(j, '$.start') = 'OBJECT', false) AS has_start,
       coalesce(json_type(j, '$.err') = 'OBJECT', false) AS has_err
FROM ${checked_log_lines}
WHERE reason IS NULL
