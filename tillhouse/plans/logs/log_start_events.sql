SELECT seq, mid, j ->> '$.common.uid' AS uid, j ->> '$.common.ch' AS ch, j ->> '$.common.vc' AS vc,
       j ->> '$.start.entry' AS entry, CAST(j ->> '$.start.loading_time' AS BIGINT) AS loading_time,
       CAST(j ->> '$.start.open_ad_id' AS BIGINT) AS open_ad_id,
       CAST(j ->> '$.start.open_ad_ms' AS BIGINT) AS open_ad_ms, ts
FROM ${valid_log_records}
WHERE has_start
