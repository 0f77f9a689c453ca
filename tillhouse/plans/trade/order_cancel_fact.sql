SELECT id, order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id, coupon_id,
       strftime(epoch_ms(TRY_CAST(c.after['operate_time'] AS BIGINT)), '%Y-%m-%d') AS date_id,
       c.after['operate_time'] AS cancel_time, sku_num, split_original_amount, split_activity_amount,
       split_coupon_amount, split_total_amount, c.ts_ms AS ts
FROM ${order_detail_fact} l
JOIN db_changes c ON c.after['id'] = l.order_id AND abs(c.ts_ms - l.ts_ms) <= 1805000
WHERE c.source['table'] = 'order_info' AND c.after['order_status'] = '1003'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY c.ts_ms DESC, c.seq DESC) = 1
