SELECT seq, mid, j ->> '$.common.vc' AS vc, j ->> '$.common.os' AS os, j ->> '$.page.page_id' AS page_id,
       has_start AS at_start, CAST(j ->> '$.err.error_code' AS BIGINT) AS error_code, j ->> '$.err.msg' AS msg, ts
FROM ${valid_log_records}
WHERE has_err
