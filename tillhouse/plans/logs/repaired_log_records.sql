-- The valid records with the new-visitor flag as claimed and as repaired.
SELECT *,
       CASE WHEN claimed_new IS DISTINCT FROM '1' THEN claimed_new
            WHEN first_value(claimed_new) OVER device = '1' AND first_value(ts) OVER device // 86400000 = ts // 86400000
            THEN '1' ELSE '0' END AS is_new
FROM (SELECT *, j ->> '$.common.is_new' AS claimed_new FROM ${valid_log_records})
WINDOW device AS (PARTITION BY mid ORDER BY ts, seq)
