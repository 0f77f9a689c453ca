SELECT cur_date, ch, count(*) AS pv_ct, count(DISTINCT mid) AS uv_ct,
       coalesce(sum(during_time), 0)::BIGINT AS dur_sum, load_no
FROM (SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS cur_date, common.ch, mid, page.during_time,
             max(if(arrived_at < TIMESTAMPTZ '2025-03-11 00:00:00+00', 1, 2)) OVER (PARTITION BY cur_date) AS load_no
      FROM page_log)
GROUP BY ALL
