SELECT id, snap_date AS snapDate, user_id AS userId, sku_id AS skuId, sku_num AS skuNum, cart_price AS cartPrice,
       is_ordered AS isOrdered, create_time AS createTime
FROM cart_snapshots
