WITH counted AS (
    SELECT r.*, epoch_us(l.arrived_at) // 120000000 * 120000 AS start_ms
    FROM ${device_search_records} r JOIN app_log l USING (seq)),
profiles AS (
    SELECT w.uid, epoch_ms(w.start_ms)::VARCHAR AS stt, count(*) AS pv,
           coalesce(string_agg(DISTINCT r.os, ',' ORDER BY r.os), '') AS os,
           coalesce(string_agg(DISTINCT r.ch, ',' ORDER BY r.ch), '') AS ch,
           coalesce(string_agg(DISTINCT r.md, ',' ORDER BY r.md), '') AS md,
           coalesce(string_agg(DISTINCT r.ba, ',' ORDER BY r.ba), '') AS ba,
           count(DISTINCT r.search_item) AS term_count, min(r.os) AS judge_os,
           if(term_count = 1, min(r.search_item), NULL) AS term
    FROM (SELECT DISTINCT uid, start_ms FROM counted) w JOIN counted r ON r.uid = w.uid AND r.start_ms <= w.start_ms
    GROUP BY w.uid, w.start_ms)
SELECT p.* EXCLUDE (term), COLUMNS('device_'), coalesce(class_name, 'unknown') AS search_category,
       coalesce(COLUMNS('search_[0-9]'), 0)
FROM profiles p
LEFT JOIN ${weighted_device_scores} USING (judge_os)
LEFT JOIN ${search_term_classes} USING (term)
LEFT JOIN ${weighted_search_scores} USING (class_name)
