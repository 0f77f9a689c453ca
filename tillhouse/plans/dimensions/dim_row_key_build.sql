SELECT id, concat(user_id, '_', order_id, '_', id) AS plain_key,
       concat(md5(coalesce(user_id, '')), '_', order_id, '_', id) AS salted_key, md5(plain_key) AS hashed_key
FROM ${order_line_versions}
WHERE is_last
