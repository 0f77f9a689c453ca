WITH images AS ${latest_images},
discounts AS (
    FROM images
    QUALIFY row_number() OVER (PARTITION BY source_table, image['order_detail_id'] ORDER BY ts_ms DESC, seq DESC) = 1)
SELECT l.id, o.id AS order_id, o.image['user_id'] AS user_id, l.image['sku_id'] AS sku_id,
       l.image['sku_name'] AS sku_name, o.image['province_id'] AS province_id,
       a.image['activity_id'] AS activity_id, a.image['activity_rule_id'] AS activity_rule_id,
       c.image['coupon_id'] AS coupon_id,
       strftime(epoch_ms(TRY_CAST(l.image['create_time'] AS BIGINT)), '%Y-%m-%d') AS date_id,
       l.image['create_time'] AS create_time, l.image['sku_num'] AS sku_num,
       CAST(TRY_CAST(l.image['sku_num'] AS DECIMAL(19, 2)) * TRY_CAST(l.image['order_price'] AS DECIMAL(19, 2))
            AS VARCHAR) AS split_original_amount,
       l.image['split_activity_amount'] AS split_activity_amount, l.image['split_coupon_amount'] AS split_coupon_amount,
       l.image['split_total_amount'] AS split_total_amount, l.ts_ms
FROM images l
JOIN images o ON o.source_table = 'order_info' AND o.id = l.image['order_id']
LEFT JOIN discounts a ON a.source_table = 'order_detail_activity' AND a.image['order_detail_id'] = l.id
LEFT JOIN discounts c ON c.source_table = 'order_detail_coupon' AND c.image['order_detail_id'] = l.id
WHERE l.source_table = 'order_detail'
