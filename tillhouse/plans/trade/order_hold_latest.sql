WITH RECURSIVE versions AS (
    SELECT *, epoch_us(arrived_at) AS arrived_us, row_number() OVER (PARTITION BY id ORDER BY arrived_at, seq) AS step
    FROM order_feed WHERE ts_ms IS NOT NULL),
held AS (
    SELECT id, step, seq AS first_seq, arrived_us AS opened_us FROM versions WHERE step = 1
    UNION ALL
    SELECT v.id, v.step, if(v.arrived_us < h.opened_us + 5000000, h.first_seq, v.seq),
           if(v.arrived_us < h.opened_us + 5000000, h.opened_us, v.arrived_us)
    FROM held h JOIN versions v ON v.id = h.id AND v.step = h.step + 1)
SELECT first_seq, id, count(*) OVER (PARTITION BY first_seq) AS held_count,
       seq, activity_id, coupon_id, split_total_amount, ts_ms
FROM held JOIN versions USING (id, step)
QUALIFY row_number() OVER (PARTITION BY first_seq ORDER BY ts_ms DESC, seq DESC) = 1
