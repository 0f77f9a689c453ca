WITH last_messages AS (
    SELECT op, if(op = 'd', before, after) AS cart
    FROM db_changes
    WHERE source['table'] = 'cart_info' AND cart['id'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cart['id'] ORDER BY ts_ms DESC, seq DESC) = 1),
fates AS (
    SELECT cart['sku_id'] AS sku_id, TRY_CAST(cart['sku_num'] AS BIGINT) AS pieces,
           CASE WHEN cart['is_ordered'] = '1' THEN 'ordered' WHEN op = 'd' THEN 'removed' ELSE 'waiting' END AS fate
    FROM last_messages)
SELECT sku_id, s.sku_name, count(*) AS cart_count, count(*) FILTER (fate = 'ordered') AS ordered_count,
       count(*) FILTER (fate = 'removed') AS removed_count, count(*) FILTER (fate = 'waiting') AS waiting_count,
       coalesce(sum(pieces) FILTER (fate = 'waiting'), 0)::BIGINT AS waiting_pieces,
       (cart_count - ordered_count) / cart_count AS abandonment_rate
FROM fates LEFT JOIN dim_sku_info s ON s.id = sku_id
WHERE sku_id IS NOT NULL
GROUP BY 1, 2
