SELECT epoch_ms(start_ms)::VARCHAR AS stt, province_id, epoch_ms(start_ms + 10000)::VARCHAR AS edt,
       left(stt, 10) AS cur_date, p.name AS province_name, order_count, order_amount
FROM (SELECT ts_ms // 10000 * 10000 AS start_ms, province_id, count(DISTINCT order_id) AS order_count,
             sum(if(is_last, total_amount, 0)) AS order_amount
      FROM ${order_line_versions} GROUP BY ALL)
LEFT JOIN dim_base p ON p.kind = 'province' AND p.id = province_id
