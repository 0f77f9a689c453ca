SELECT seq, (place - 1)::INT AS pos, mid, j ->> '$.common.uid' AS uid, j ->> '$.page.page_id' AS page_id,
       e ->> 'action_id' AS action_id, e ->> 'item' AS item, e ->> 'item_type' AS item_type,
       CAST(e ->> 'ts' AS BIGINT) AS action_ts
FROM (SELECT *, unnest(j -> '$.actions[*]') AS e, generate_subscripts(j -> '$.actions[*]', 1) AS place
      FROM ${valid_log_records} WHERE NOT has_start)
