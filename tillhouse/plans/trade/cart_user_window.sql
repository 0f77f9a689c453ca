WITH firsts AS (
    SELECT min(ts_ms) // 5000 * 5000 AS start_ms
    FROM db_changes
    WHERE source['table'] = 'cart_info' AND after['user_id'] IS NOT NULL
    GROUP BY after['user_id'], ts_ms // 86400000)
SELECT epoch_ms(start_ms)::VARCHAR AS stt, epoch_ms(start_ms + 5000)::VARCHAR AS edt, left(stt, 10) AS cur_date,
       count(*) AS cart_add_uu_ct
FROM firsts
GROUP BY start_ms
