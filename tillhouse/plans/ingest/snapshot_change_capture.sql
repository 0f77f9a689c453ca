WITH exports AS (SELECT DISTINCT * FROM cart_snapshots),
days AS (
    SELECT snap_date, lag(snap_date) OVER (ORDER BY snap_date) AS day_before
    FROM (SELECT DISTINCT snap_date FROM exports)),
old AS (SELECT e.* REPLACE (d.snap_date AS snap_date) FROM exports e JOIN days d ON d.day_before = e.snap_date)
SELECT coalesce(n.id, o.id) AS id, coalesce(n.snap_date, o.snap_date) AS snap_date,
       CASE WHEN n.snap_date = (SELECT min(snap_date) FROM days) THEN 'r'
            WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       o.user_id AS before_user_id, o.sku_id AS before_sku_id, o.sku_num AS before_sku_num,
       o.cart_price AS before_cart_price, o.is_ordered AS before_is_ordered, o.create_time AS before_create_time,
       n.user_id AS after_user_id, n.sku_id AS after_sku_id, n.sku_num AS after_sku_num,
       n.cart_price AS after_cart_price, n.is_ordered AS after_is_ordered, n.create_time AS after_create_time
FROM exports n FULL JOIN old o ON n.id = o.id AND n.snap_date = o.snap_date
WHERE (n.id, n.user_id, n.sku_id, n.sku_num, n.cart_price, n.is_ordered, n.create_time)
      IS DISTINCT FROM (o.id, o.user_id, o.sku_id, o.sku_num, o.cart_price, o.is_ordered, o.create_time)
