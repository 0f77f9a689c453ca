SELECT epoch_ms(start_ms)::VARCHAR AS stt, page_id, epoch_ms(start_ms + 10000)::VARCHAR AS edt,
       count(*) AS pv_ct, coalesce(sum(during_time), 0)::BIGINT AS dur_sum
FROM (SELECT ts // 10000 * 10000 AS start_ms, page.page_id, page.during_time FROM page_log)
WHERE start_ms + 10000 <= (SELECT max(ts) - 3000 FROM page_log)
GROUP BY start_ms, page_id
