WITH versions AS ${order_line_versions}
SELECT seq, 1 AS sign, id, order_id, sku_id, province_id, ts_ms,
       original_amount, activity_amount, coupon_amount, total_amount
FROM versions
UNION ALL
SELECT next_seq, -1, id, order_id, sku_id, province_id, ts_ms,
       -original_amount, -activity_amount, -coupon_amount, -total_amount
FROM versions WHERE NOT is_last
