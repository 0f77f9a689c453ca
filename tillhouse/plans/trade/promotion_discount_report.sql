WITH applied AS (
    SELECT 'activity' AS promotion_kind, activity_id AS promotion_id, split_activity_amount AS discount, *
    FROM ${order_detail_fact}
    UNION ALL
    SELECT 'coupon', coupon_id, split_coupon_amount, * FROM ${order_detail_fact})
SELECT promotion_kind, promotion_id, n.image[promotion_kind || '_name'] AS promotion_name,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(TRY_CAST(split_original_amount AS DECIMAL(36, 2))), 0) AS original_amount,
       coalesce(sum(TRY_CAST(discount AS DECIMAL(36, 2))), 0) AS discount_amount,
       discount_amount::DOUBLE / nullif(original_amount, 0)::DOUBLE AS discount_rate
FROM applied LEFT JOIN ${latest_images} n ON n.source_table = promotion_kind || '_info' AND n.id = promotion_id
WHERE promotion_id IS NOT NULL
GROUP BY 1, 2, 3
