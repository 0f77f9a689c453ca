SELECT seq, mid, j ->> '$.common.uid' AS uid, j ->> '$.common.sid' AS sid, j ->> '$.common.ar' AS ar,
       j ->> '$.common.ch' AS ch, j ->> '$.common.vc' AS vc, j ->> '$.common.os' AS os, claimed_new, is_new,
       j ->> '$.page.page_id' AS page_id, j ->> '$.page.last_page_id' AS last_page_id, j ->> '$.page.item' AS item,
       j ->> '$.page.item_type' AS item_type, CAST(j ->> '$.page.during_time' AS BIGINT) AS during_time, ts
FROM ${repaired_log_records}
WHERE NOT has_start
