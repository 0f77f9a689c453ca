WITH RECURSIVE links AS (
    FROM (SELECT DISTINCT mid, common.uid FROM page_log WHERE common.uid <> '')
    QUALIFY count(*) OVER (PARTITION BY mid) <= 10),
reached AS (
    SELECT uid, uid AS origin FROM links
    UNION
    SELECT b.uid, r.origin FROM reached r JOIN links a USING (uid) JOIN links b USING (mid) WHERE b.uid > r.origin),
users AS (SELECT uid, min(origin) AS group_id FROM reached GROUP BY uid),
nodes AS (
    SELECT 'user' AS node_kind, uid AS node_id, group_id FROM users
    UNION
    SELECT 'device', mid, group_id FROM links JOIN users USING (uid))
SELECT *, count(*) FILTER (node_kind = 'user') OVER (PARTITION BY group_id) AS user_count,
       count(*) FILTER (node_kind = 'device') OVER (PARTITION BY group_id) AS device_count
FROM nodes
