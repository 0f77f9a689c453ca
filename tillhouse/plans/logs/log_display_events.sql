SELECT seq, (place - 1)::INT AS pos, mid, j ->> '$.common.uid' AS uid, j ->> '$.page.page_id' AS page_id,
       e ->> 'item' AS item, e ->> 'item_type' AS item_type,
       CAST(e ->> 'pos_id' AS INT) AS pos_id, CAST(e ->> 'pos_seq' AS INT) AS pos_seq, ts
FROM (SELECT *, unnest(j -> '$.displays[*]') AS e, generate_subscripts(j -> '$.displays[*]', 1) AS place
      FROM ${valid_log_records} WHERE NOT has_start)
