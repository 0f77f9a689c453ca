WITH claims AS (
    SELECT image['coupon_id'] AS coupon_id, image['user_id'] AS user_id,
           TRY_CAST(image['get_time'] AS BIGINT) AS got_ms, TRY_CAST(image['used_time'] AS BIGINT) AS used_ms
    FROM ${latest_images} WHERE source_table = 'coupon_use')
SELECT coupon_id, n.image['coupon_name'] AS coupon_name, count(*) AS claimed_count,
       count(DISTINCT user_id) AS user_count, count(used_ms) AS used_count,
       sum(used_ms - got_ms)::DOUBLE / count(used_ms - got_ms) AS mean_wait_ms,
       used_count / claimed_count AS redemption_rate
FROM claims LEFT JOIN ${latest_images} n ON n.source_table = 'coupon_info' AND n.id = coupon_id
WHERE coupon_id IS NOT NULL
GROUP BY 1, 2
