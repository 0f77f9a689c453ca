WITH sales AS (
    SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS cur_date, sku_id, count(DISTINCT order_id) AS order_count,
           sum(total_amount) AS order_amount
    FROM ${order_line_versions}
    WHERE sku_id IS NOT NULL AND seq IN (SELECT max(seq) FROM order_feed GROUP BY id)
    GROUP BY ALL)
SELECT cur_date, sku_id, category1_id,
       row_number() OVER (PARTITION BY cur_date, category1_id ORDER BY order_amount DESC, sku_id)::INT AS sales_rank,
       order_count, order_amount, sum(order_amount) OVER (PARTITION BY cur_date, category1_id) AS category_amount
FROM sales LEFT JOIN ${sku_wide_dimension} USING (sku_id)
QUALIFY sales_rank <= 10
