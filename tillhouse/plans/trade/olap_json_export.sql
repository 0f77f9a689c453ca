SELECT *, concat_ws(',', 'curDate', 'orderAmount', 'orderCount', if(province_id IS NULL, NULL, 'provinceId'),
                    if(province_name IS NULL, NULL, 'provinceName')) AS members
FROM (SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS cur_date, province_id, p.name AS province_name,
             count(DISTINCT order_id) AS order_count, sum(total_amount) AS order_amount
      FROM ${order_line_versions} LEFT JOIN dim_base p ON p.kind = 'province' AND p.id = province_id
      WHERE is_last
      GROUP BY ALL)
