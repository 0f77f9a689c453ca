SELECT after['id'] AS id, after['user_id'] AS user_id, after['sku_id'] AS sku_id, dic_code AS appraise,
       info.dic_name AS appraise_name, after['comment_txt'] AS comment_txt, ts_ms
FROM db_changes JOIN base_dic ON dic_code = after['appraise']
WHERE source['table'] = 'comment_info' AND op = 'c' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) = 1
