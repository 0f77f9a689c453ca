WITH views AS (
    SELECT ts // 10000 * 10000 AS start_ms, common.vc, common.ch, common.ar, common.is_new, page,
           row_number() OVER (PARTITION BY mid, ts // 86400000 ORDER BY ts, seq) = 1 AS is_first
    FROM page_log)
SELECT epoch_ms(start_ms)::VARCHAR AS stt, vc, ch, ar, is_new, epoch_ms(start_ms + 10000)::VARCHAR AS edt,
       left(stt, 10) AS cur_date, count(*) FILTER (is_first) AS uv_ct,
       count(*) FILTER (coalesce(page.last_page_id, '') = '') AS sv_ct, count(*) AS pv_ct,
       coalesce(sum(page.during_time), 0)::BIGINT AS dur_sum
FROM views
GROUP BY start_ms, vc, ch, ar, is_new
