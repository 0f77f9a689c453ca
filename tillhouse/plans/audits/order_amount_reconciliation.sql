WITH orders AS (
    SELECT id AS order_id, true AS has_order, TRY_CAST(image['total_amount'] AS DECIMAL(36, 2)) AS total_amount
    FROM ${latest_images} WHERE source_table = 'order_info'),
lines AS (
    SELECT image['order_id'] AS order_id, count(*) AS n,
           sum(TRY_CAST(image['split_total_amount'] AS DECIMAL(36, 2))) AS amount
    FROM ${latest_images} WHERE source_table = 'order_detail' GROUP BY 1),
payments AS (
    SELECT image['order_id'] AS order_id, count(*) AS n, sum(TRY_CAST(image['total_amount'] AS DECIMAL(36, 2))) AS amount
    FROM ${latest_images} WHERE source_table = 'payment_info' AND image['payment_status'] = '1602' GROUP BY 1),
balances AS (
    SELECT order_id, has_order, total_amount, coalesce(l.n, 0) AS line_count, coalesce(l.amount, 0) AS line_amount,
           coalesce(p.n, 0) AS payment_count, coalesce(p.amount, 0) AS paid_amount
    FROM orders FULL JOIN lines l USING (order_id) FULL JOIN payments p USING (order_id))
SELECT order_id,
       CASE WHEN has_order IS NULL THEN 'no_order' WHEN total_amount IS NULL THEN 'no_total'
            WHEN line_count = 0 THEN 'no_lines' WHEN line_amount <> total_amount THEN 'lines_differ'
            WHEN payment_count > 1 THEN 'paid_twice'
            WHEN payment_count = 1 AND paid_amount <> total_amount THEN 'payment_differs' END AS problem,
       total_amount, line_count, line_amount, payment_count, paid_amount
FROM balances
WHERE order_id IS NOT NULL AND problem IS NOT NULL
