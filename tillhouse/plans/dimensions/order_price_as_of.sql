WITH lines AS (
    SELECT after['id'] AS id, after['sku_id'] AS sku_id, ts_ms,
           TRY_CAST(after['order_price'] AS DECIMAL(16, 2)) AS order_price
    FROM db_changes
    WHERE source['table'] = 'order_detail' AND after['id'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after['id'] ORDER BY ts_ms, seq) = 1),
prices AS (
    SELECT after['id'] AS sku_id, ts_ms, seq, TRY_CAST(after['price'] AS DECIMAL(16, 2)) AS price
    FROM db_changes
    WHERE source['db'] = 'shop' AND source['table'] = 'sku_info' AND op <> 'd' AND price IS NOT NULL)
SELECT l.*, coalesce(p.price, TRY_CAST(s.price AS DECIMAL(16, 2))) AS list_price, order_price - list_price AS price_gap
FROM lines l
LEFT JOIN prices p ON p.sku_id = l.sku_id AND p.ts_ms <= l.ts_ms
LEFT JOIN dim_sku_info s ON s.id = l.sku_id
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY p.ts_ms DESC, p.seq DESC) = 1
