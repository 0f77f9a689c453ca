WITH versions AS ${order_line_versions},
bookings AS (
    SELECT epoch_us(arrived_at) // 10000000 * 10000 AS start_ms, sku_id, total_amount FROM versions
    UNION ALL
    SELECT epoch_us(next_arrived_at) // 10000000 * 10000, sku_id, -total_amount FROM versions WHERE NOT is_last)
SELECT epoch_ms(start_ms)::VARCHAR AS stt, sku_id, epoch_ms(start_ms + 10000)::VARCHAR AS edt,
       count(*) AS booking_count, sum(total_amount) AS order_amount
FROM bookings
GROUP BY start_ms, sku_id
