SELECT min(seq) AS seq, coalesce(j ->> '$.common.uid', 'home') AS uid, j ->> '$.common.ar' AS ar,
       string_split(j ->> '$.common.os', ' ')[1] AS os, j ->> '$.common.ch' AS ch, j ->> '$.common.md' AS md,
       j ->> '$.common.ba' AS ba, j ->> '$.common.vc' AS vc,
       if((j ->> '$.page.item_type') = 'keyword', j ->> '$.page.item', NULL) AS search_item, arg_min(ts, seq) AS ts
FROM ${valid_log_records}
WHERE uid <> ''
GROUP BY ALL
