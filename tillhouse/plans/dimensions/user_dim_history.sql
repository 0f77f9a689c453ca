WITH messages AS (
    SELECT if(op = 'd', before['id'], after['id']) AS user_id, op, ts_ms, seq,
           after['user_level'] AS user_level, after['gender'] AS gender, after['email'] AS email
    FROM db_changes
    WHERE source['table'] = 'user_info' AND op IN ('r', 'c', 'u', 'd') AND user_id IS NOT NULL),
turns AS (
    FROM messages
    WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER w = 'd'
         OR (user_level, gender, email) IS DISTINCT FROM lag((user_level, gender, email)) OVER w)
SELECT user_id, (count(*) FILTER (op <> 'd') OVER w)::INT AS version_no, user_level, gender, email,
       ts_ms AS valid_from_ms, lead(ts_ms) OVER w AS valid_to_ms, valid_to_ms IS NULL AS is_current
FROM turns
WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)
QUALIFY op <> 'd'
