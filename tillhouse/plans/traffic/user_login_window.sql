WITH firsts AS (
    SELECT common.uid, ts // 86400000 AS day_no, min(ts) // 10800000 * 10800000 AS start_ms
    FROM page_log
    WHERE common.uid <> '' AND coalesce(page.last_page_id, '') IN ('', 'login')
    GROUP BY ALL)
SELECT epoch_ms(start_ms)::VARCHAR AS stt, epoch_ms(start_ms + 10800000)::VARCHAR AS edt, left(stt, 10) AS cur_date,
       count(*) AS uu_ct, count(*) FILTER (days_away >= 8) AS back_ct
FROM (SELECT *, day_no - lag(day_no) OVER (PARTITION BY uid ORDER BY day_no) AS days_away FROM firsts)
GROUP BY start_ms
