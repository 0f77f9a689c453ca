WITH images AS ${latest_images}
SELECT r.id, r.image['user_id'] AS user_id, o.id AS order_id, r.image['sku_id'] AS sku_id,
       o.image['province_id'] AS province_id,
       strftime(epoch_ms(TRY_CAST(r.image['create_time'] AS BIGINT)), '%Y-%m-%d') AS date_id,
       r.image['create_time'] AS create_time, t.dic_code AS refund_type_code, t.info.dic_name AS refund_type_name,
       w.dic_code AS refund_reason_type_code, w.info.dic_name AS refund_reason_type_name,
       r.image['refund_reason_txt'] AS refund_reason_txt, r.image['refund_num'] AS refund_num,
       r.image['refund_amount'] AS refund_amount, r.ts_ms
FROM images r
JOIN images o ON o.source_table = 'order_info' AND o.id = r.image['order_id']
JOIN base_dic t ON t.dic_code = r.image['refund_type']
JOIN base_dic w ON w.dic_code = r.image['refund_reason_type']
WHERE r.source_table = 'order_refund_info'
