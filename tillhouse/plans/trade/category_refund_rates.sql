WITH moves AS (
    SELECT image['sku_id'] AS sku_id, source_table = 'order_detail' AS is_sale,
           TRY_CAST(image[if(is_sale, 'sku_num', 'refund_num')] AS BIGINT) AS pieces,
           TRY_CAST(image[if(is_sale, 'split_total_amount', 'refund_amount')] AS DECIMAL(36, 2)) AS amount
    FROM ${latest_images}
    WHERE source_table = 'order_detail' OR (source_table = 'order_refund_info' AND image['refund_status'] = '0705'))
SELECT category1_id, category1_name, trademark_id, trademark_name,
       coalesce(sum(pieces) FILTER (is_sale), 0)::BIGINT AS sold_pieces,
       coalesce(sum(amount) FILTER (is_sale), 0) AS sold_amount,
       coalesce(sum(pieces) FILTER (NOT is_sale), 0)::BIGINT AS refunded_pieces,
       coalesce(sum(amount) FILTER (NOT is_sale), 0) AS refunded_amount,
       refunded_amount::DOUBLE / nullif(sold_amount, 0)::DOUBLE AS refund_rate
FROM moves LEFT JOIN ${sku_wide_dimension} USING (sku_id)
GROUP BY 1, 2, 3, 4
