SELECT epoch_ms(start_ms)::VARCHAR AS stt, w.sku_id, epoch_ms(start_ms + 10000)::VARCHAR AS edt,
       left(stt, 10) AS cur_date, s.* EXCLUDE (sku_id, full_path), w.* EXCLUDE (start_ms, sku_id)
FROM (SELECT ts_ms // 10000 * 10000 AS start_ms, sku_id,
             sum(if(is_last, original_amount, 0)) AS original_amount,
             sum(if(is_last, activity_amount, 0)) AS activity_reduce_amount,
             sum(if(is_last, coupon_amount, 0)) AS coupon_reduce_amount,
             sum(if(is_last, total_amount, 0)) AS order_amount
      FROM ${order_line_versions} GROUP BY ALL) w
LEFT JOIN ${sku_wide_dimension} s ON s.sku_id = w.sku_id
