WITH reached AS (
    SELECT s.source_table, c.after, c.ts_ms
    FROM db_changes c
    JOIN (VALUES ('refund_payment', 'refund_status', '1602', 'id', 'id'),
                 ('order_refund_info', 'refund_status', '0705', 'order_id', 'sku_id'),
                 ('order_info', 'order_status', '1006', 'id', 'id')) s(source_table, entry, status, key1, key2)
      ON s.source_table = c.source['table']
    WHERE c.op = 'u' AND c.before[s.entry] IS NOT NULL AND c.after[s.entry] = s.status
    QUALIFY row_number() OVER (PARTITION BY s.source_table, c.after[s.key1], c.after[s.key2]
                               ORDER BY c.ts_ms DESC, c.seq DESC) = 1)
SELECT p.after['id'] AS id, o.after['user_id'] AS user_id, p.after['order_id'] AS order_id, p.after['sku_id'] AS sku_id,
       o.after['province_id'] AS province_id, d.dic_code AS payment_type_code, d.info.dic_name AS payment_type_name,
       p.after['callback_time'] AS callback_time, r.after['refund_num'] AS refund_num,
       p.after['total_amount'] AS refund_amount, p.ts_ms
FROM reached p
JOIN reached r ON r.source_table = 'order_refund_info'
              AND r.after['order_id'] = p.after['order_id'] AND r.after['sku_id'] = p.after['sku_id']
JOIN reached o ON o.source_table = 'order_info' AND o.after['id'] = p.after['order_id']
JOIN base_dic d ON d.dic_code = p.after['payment_type']
WHERE p.source_table = 'refund_payment' AND p.after['id'] IS NOT NULL
