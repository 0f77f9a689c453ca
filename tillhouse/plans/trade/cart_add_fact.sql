SELECT seq, after['id'] AS id, after['user_id'] AS user_id, after['sku_id'] AS sku_id,
       if(op = 'c', after['sku_num'],
          CAST(TRY_CAST(after['sku_num'] AS BIGINT) - TRY_CAST(before['sku_num'] AS BIGINT) AS VARCHAR)) AS sku_num,
       ts_ms AS ts
FROM db_changes
WHERE source['table'] = 'cart_info'
