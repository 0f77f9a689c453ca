WITH records AS ${repaired_log_records}
SELECT seq, if(has_start, 'start', 'page') AS output, 0 AS pos, mid, is_new, ts FROM records
UNION ALL
SELECT seq, 'err', 0, mid, is_new, ts FROM records WHERE has_err
UNION ALL
SELECT seq, 'display', unnest(range(json_array_length(j, '$.displays')::BIGINT))::INT, mid, is_new, ts
FROM records WHERE NOT has_start
UNION ALL
SELECT seq, 'action', unnest(range(json_array_length(j, '$.actions')::BIGINT))::INT, mid, is_new, ts
FROM records WHERE NOT has_start
UNION ALL
SELECT seq, 'dirty', 0, NULL, NULL, NULL FROM app_log ANTI JOIN records USING (seq)
