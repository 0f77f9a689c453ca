WITH images AS ${latest_images},
users AS (
    SELECT if(op = 'd', before['id'], after['id']) AS uid, op, after,
           DATE '1970-01-01' + TRY_CAST(after['birthday'] AS INT) AS born
    FROM db_changes
    WHERE source['table'] = 'user_info' AND uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts_ms DESC, seq DESC) = 1),
body AS (
    SELECT image['uid'] AS uid, image['height'] AS height, image['weight'] AS weight
    FROM images WHERE source_table = 'user_info_sup_msg'
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts_ms DESC, seq DESC) = 1),
buying AS (
    SELECT image['user_id'] AS uid, count(*) AS orders, sum(TRY_CAST(image['total_amount'] AS DECIMAL(36, 2))) AS spent
    FROM images WHERE source_table = 'order_info' AND image['order_status'] IS DISTINCT FROM '1003' GROUP BY ALL),
browsing AS (SELECT common.uid, count(*) AS views, count(DISTINCT ts // 86400000) AS days FROM page_log GROUP BY ALL),
searching AS (
    SELECT uid, first(item ORDER BY uses DESC, item) AS top_term
    FROM (SELECT common.uid, page.item, count(*) AS uses
          FROM page_log WHERE page.item_type = 'keyword' AND page.item IS NOT NULL GROUP BY ALL)
    GROUP BY uid)
SELECT uid, after['user_level'] AS user_level, coalesce(after['gender'], 'home') AS gender,
       (2025 - year(born) - if(month(born) > 3, 1, 0))::INT AS age, height, weight,
       coalesce(orders, 0) AS order_count, coalesce(spent, 0) AS order_amount,
       coalesce(views, 0) AS pv, coalesce(days, 0) AS active_days, top_term
FROM users
LEFT JOIN body USING (uid) LEFT JOIN buying USING (uid) LEFT JOIN browsing USING (uid) LEFT JOIN searching USING (uid)
WHERE op <> 'd'
