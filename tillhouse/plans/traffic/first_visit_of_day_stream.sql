SELECT mid, strftime(epoch_ms(ts), '%Y-%m-%d') AS cur_date, seq, ts, common.ch AS ch, page.page_id AS page_id,
       (ts // 86400000 - lag(ts // 86400000) OVER (PARTITION BY mid ORDER BY ts))::INT AS days_since_last
FROM (FROM page_log QUALIFY row_number() OVER (PARTITION BY mid, ts // 86400000 ORDER BY ts, seq) = 1)
