SELECT delay_ms, strftime(epoch_ms(ts), '%Y-%m-%d') AS cur_date, count(*) AS row_count,
       count(*) FILTER (ts < high_mark - delay_ms) AS behind_count,
       count(*) FILTER (ts // 10000 * 10000 + 10000 <= high_mark - delay_ms) AS dropped_count
FROM (SELECT ts, unnest([0, 1000, 3000]) AS delay_ms,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
      FROM page_log)
GROUP BY ALL
