WITH views AS (SELECT common.sid, common.ch, page.page_id, ts, seq FROM page_log WHERE common.sid <> ''),
sessions AS (
    SELECT sid, min(ts) AS first_ts, max(ts) - min(ts) AS span, first(ch ORDER BY ts, seq) AS ch,
           count(DISTINCT (ts, page_id)) AS view_count
    FROM views GROUP BY sid),
details AS (SELECT sid, min(ts) AS reached FROM views WHERE page_id = 'good_detail' GROUP BY sid),
carts AS (
    SELECT sid, min(ts) AS reached FROM views JOIN details d USING (sid)
    WHERE page_id = 'cart' AND ts > d.reached GROUP BY sid),
ordered AS (
    SELECT sid, min(ts) AS reached FROM views JOIN carts c USING (sid)
    WHERE page_id = 'order' AND ts > c.reached GROUP BY sid),
paid AS (
    SELECT sid, min(ts) AS reached FROM views JOIN ordered o USING (sid)
    WHERE page_id = 'payment' AND ts > o.reached GROUP BY sid)
SELECT strftime(epoch_ms(first_ts), '%Y-%m-%d') AS cur_date, ch, count(*) AS session_count,
       count(*) FILTER (view_count = 1) AS bounce_count, sum(span)::BIGINT AS span_ms,
       count(details.reached) AS detail_count, count(carts.reached) AS cart_count,
       count(ordered.reached) AS order_count, count(paid.reached) AS payment_count
FROM sessions
LEFT JOIN details USING (sid) LEFT JOIN carts USING (sid) LEFT JOIN ordered USING (sid) LEFT JOIN paid USING (sid)
GROUP BY ALL
