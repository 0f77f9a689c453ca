WITH firsts AS (
    SELECT page.page_id, min(ts) // 3000 * 3000 AS start_ms
    FROM page_log
    WHERE page.page_id IN ('home', 'good_detail')
    GROUP BY mid, page.page_id, ts // 86400000)
SELECT epoch_ms(start_ms)::VARCHAR AS stt, epoch_ms(start_ms + 3000)::VARCHAR AS edt, left(stt, 10) AS cur_date,
       count(*) FILTER (page_id = 'home') AS home_uv_ct, count(*) FILTER (page_id = 'good_detail') AS good_detail_uv_ct
FROM firsts
GROUP BY start_ms
