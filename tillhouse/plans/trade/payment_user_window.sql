WITH firsts AS (
    SELECT after['user_id'] AS user_id, min(ts_ms) AS first_ms
    FROM db_changes
    WHERE source['table'] = 'payment_info' AND op = 'u' AND before['payment_status'] IS NOT NULL
      AND after['payment_status'] = '1602' AND after['user_id'] <> ''
    GROUP BY user_id, ts_ms // 86400000),
marked AS (
    SELECT first_ms // 10000 * 10000 AS start_ms, first_ms = min(first_ms) OVER (PARTITION BY user_id) AS is_new
    FROM firsts)
SELECT epoch_ms(start_ms)::VARCHAR AS stt, epoch_ms(start_ms + 10000)::VARCHAR AS edt, stt[:10] AS cur_date,
       count(*) AS payer_ct, count(*) FILTER (is_new) AS new_payer_ct
FROM marked
GROUP BY start_ms
