SELECT p.seq AS payment_seq, l.seq AS line_seq, l.after['order_id'] AS order_id, l.after['id'] AS order_detail_id,
       l.after['sku_id'] AS sku_id, l.after['split_total_amount'] AS split_total_amount,
       p.after['payment_type'] AS payment_type, p.ts_ms - l.ts_ms AS wait_ms
FROM db_changes p
JOIN db_changes l ON l.after['order_id'] = p.after['order_id'] AND l.ts_ms BETWEEN p.ts_ms - 1800000 AND p.ts_ms + 5000
WHERE p.source['table'] = 'payment_info' AND p.op = 'u'
  AND p.before['payment_status'] IS NOT NULL AND p.after['payment_status'] = '1602'
  AND l.source['table'] = 'order_detail' AND l.op = 'c'
