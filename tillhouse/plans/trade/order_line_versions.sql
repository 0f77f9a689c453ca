-- The order feed without tombstones, with its amounts as numbers and each line's last version marked.
SELECT *, coalesce(TRY_CAST(split_original_amount AS DECIMAL(36, 2)), 0) AS original_amount,
       coalesce(TRY_CAST(split_activity_amount AS DECIMAL(36, 2)), 0) AS activity_amount,
       coalesce(TRY_CAST(split_coupon_amount AS DECIMAL(36, 2)), 0) AS coupon_amount,
       coalesce(TRY_CAST(split_total_amount AS DECIMAL(36, 2)), 0) AS total_amount,
       lead(seq) OVER line AS next_seq, lead(arrived_at) OVER line AS next_arrived_at, next_seq IS NULL AS is_last
FROM order_feed
WHERE ts_ms IS NOT NULL
WINDOW line AS (PARTITION BY id ORDER BY seq)
