WITH steps AS (
    SELECT id, 'r' AS op, 0 AS step, sku_name, spu_id, tm_id, category3_id, price FROM dim_sku_info
    UNION ALL
    SELECT if(op = 'd', before['id'], after['id']), op, row_number() OVER (ORDER BY ts_ms, seq),
           nullif(after['sku_name'], ''), nullif(after['spu_id'], ''), nullif(after['tm_id'], ''),
           nullif(after['category3_id'], ''), nullif(after['price'], '')
    FROM db_changes
    WHERE source['db'] = 'shop' AND source['table'] = 'sku_info' AND op IN ('r', 'c', 'u', 'd'))
SELECT id, arg_max(sku_name, step) AS sku_name, arg_max(spu_id, step) AS spu_id, arg_max(tm_id, step) AS tm_id,
       arg_max(category3_id, step) AS category3_id, arg_max(price, step) AS price
FROM steps s
WHERE id IS NOT NULL AND NOT EXISTS (FROM steps d WHERE d.op = 'd' AND d.id = s.id AND d.step >= s.step)
GROUP BY id
