WITH cohorts AS (
    SELECT mid, min(epoch_ms(ts)::DATE) AS cohort, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM page_log GROUP BY mid)
SELECT cohort::VARCHAR AS cohort_date, (epoch_ms(ts)::DATE - cohort)::INT AS day_offset,
       count(DISTINCT mid) AS active_count, cohort_size, active_count / cohort_size AS retention
FROM page_log JOIN cohorts USING (mid)
GROUP BY cohort_date, day_offset, cohort_size
