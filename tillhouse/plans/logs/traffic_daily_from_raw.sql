WITH records AS (FROM ${valid_log_records} QUALIFY row_number() OVER (PARTITION BY line ORDER BY seq) = 1),
marked AS (
    SELECT *, first_value(j ->> '$.common.is_new') OVER device = '1'
              AND first_value(ts) OVER device // 86400000 = ts // 86400000 AS is_new
    FROM records
    WINDOW device AS (PARTITION BY mid ORDER BY ts, seq))
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS cur_date, j ->> '$.common.ch' AS ch, j ->> '$.common.vc' AS vc,
       count(DISTINCT mid) AS device_count, count(DISTINCT mid) FILTER (is_new) AS new_device_count,
       count(*) FILTER (has_start) AS start_count, count(*) FILTER (NOT has_start) AS page_count,
       count(*) FILTER (has_err) AS error_count,
       count(*) FILTER (NOT has_start AND coalesce(j ->> '$.page.last_page_id', '') = '') AS session_count
FROM marked
GROUP BY ALL
