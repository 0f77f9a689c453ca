WITH images AS ${latest_images},
orders AS (
    SELECT strftime(epoch_ms(TRY_CAST(o.image['create_time'] AS BIGINT)), '%Y-%m-%d') AS cur_date,
           o.image['province_id'] AS province_id, o.image['user_id'] AS user_id, o.image['order_status'] AS status,
           EXISTS (FROM images p WHERE p.source_table = 'payment_info' AND p.image['order_id'] = o.id
                                   AND p.image['payment_status'] = '1602') AS is_paid,
           (SELECT sum(TRY_CAST(l.image['split_total_amount'] AS DECIMAL(36, 2))) FROM images l
            WHERE l.source_table = 'order_detail' AND l.image['order_id'] = o.id) AS ordered,
           (SELECT sum(TRY_CAST(r.image['refund_amount'] AS DECIMAL(36, 2))) FROM images r
            WHERE r.source_table = 'order_refund_info' AND r.image['order_id'] = o.id
              AND r.image['refund_status'] = '0705') AS refunded
    FROM images o WHERE o.source_table = 'order_info')
SELECT cur_date, province_id, p.name AS province_name, count(*) AS order_count, count(DISTINCT user_id) AS buyer_count,
       count(*) FILTER (status = '1003') AS cancelled_count, count(*) FILTER (is_paid) AS paid_count,
       coalesce(sum(ordered), 0) AS order_amount, coalesce(sum(ordered) FILTER (is_paid), 0) AS paid_amount,
       coalesce(sum(refunded), 0) AS refund_amount
FROM orders LEFT JOIN dim_base p ON p.kind = 'province' AND p.id = province_id
GROUP BY ALL
