SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS cur_date, nullif(page.last_page_id, '') AS from_page,
       page.page_id AS to_page, count(*) AS move_count, count(DISTINCT mid) AS device_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cur_date, from_page) AS move_share
FROM page_log
WHERE page.page_id IS NOT NULL
GROUP BY cur_date, from_page, to_page
