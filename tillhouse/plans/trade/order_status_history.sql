WITH messages AS (
    SELECT after['id'] AS order_id, after['order_status'] AS status, ts_ms, seq,
           lag(status) OVER (PARTITION BY order_id ORDER BY ts_ms, seq) AS status_before
    FROM db_changes
    WHERE source['table'] = 'order_info' AND order_id IS NOT NULL AND status IS NOT NULL)
SELECT order_id, list(status ORDER BY ts_ms, seq) FILTER (status IS DISTINCT FROM status_before) AS statuses,
       min(ts_ms) FILTER (status = '1001') AS created_ms, min(ts_ms) FILTER (status = '1002') AS paid_ms,
       min(ts_ms) FILTER (status = '1003') AS cancelled_ms, min(ts_ms) FILTER (status = '1006') AS refunded_ms,
       paid_ms - created_ms AS pay_delay_ms
FROM messages
GROUP BY order_id
