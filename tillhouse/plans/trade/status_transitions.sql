SELECT s.source_table, strftime(epoch_ms(c.ts_ms), '%Y-%m-%d') AS cur_date, c.before[s.entry] AS from_status,
       c.after[s.entry] AS to_status, d.info.dic_name AS to_name,
       count(*) AS message_count, count(DISTINCT c.after['id']) AS row_count
FROM db_changes c
JOIN (VALUES ('order_info', 'order_status'), ('payment_info', 'payment_status'),
             ('order_refund_info', 'refund_status'), ('refund_payment', 'refund_status')) s(source_table, entry)
  ON s.source_table = c.source['table']
LEFT JOIN base_dic d ON d.dic_code = c.after[s.entry]
WHERE c.op = 'u' AND c.before[s.entry] <> c.after[s.entry]
GROUP BY ALL
