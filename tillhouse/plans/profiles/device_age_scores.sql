SELECT * FROM (SELECT uid, min(os) AS judge_os FROM ${user_page_views} GROUP BY uid)
LEFT JOIN ${weighted_device_scores} USING (judge_os)
