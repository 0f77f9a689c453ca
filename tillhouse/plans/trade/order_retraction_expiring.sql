SELECT id, count(*) AS version_count, count(*) FILTER (withdrawn) AS withdrawn_count,
       sum(if(withdrawn, 0, total_amount)) AS booked_amount,
       booked_amount - arg_max(total_amount, (arrived_at, seq)) AS overcount
FROM (SELECT *, epoch_us(lead(arrived_at) OVER (PARTITION BY id ORDER BY arrived_at, seq)) - epoch_us(arrived_at)
                < 10000000 AS withdrawn
      FROM ${order_line_versions})
GROUP BY id
