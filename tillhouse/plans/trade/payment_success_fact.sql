SELECT s.source_table, id AS order_detail_id, order_id, user_id, sku_id, sku_name, province_id, activity_id,
       activity_rule_id, coupon_id, d.dic_code AS payment_type_code, d.info.dic_name AS payment_type_name,
       p.after['callback_time'] AS callback_time, sku_num, split_original_amount, split_activity_amount,
       split_coupon_amount, split_total_amount AS split_payment_amount, p.ts_ms
FROM (VALUES ('refund_payment', 'refund_status'), ('payment_info', 'payment_status')) s(source_table, status)
JOIN db_changes p ON p.source['table'] = s.source_table
JOIN base_dic d ON d.dic_code = p.after['payment_type']
JOIN ${order_detail_fact} l ON l.order_id = p.after['order_id']
WHERE p.op = 'u' AND p.before[s.status] IS NOT NULL AND p.after[s.status] = '1602'
QUALIFY row_number() OVER (PARTITION BY s.source_table, id ORDER BY p.ts_ms DESC, p.seq DESC) = 1
