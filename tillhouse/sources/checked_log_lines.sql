-- Every app log line, parsed if it is a JSON object, with the reason why it is no valid record.
SELECT *,
       CASE WHEN line IS NULL OR line = '' THEN 'empty'
            WHEN j IS NULL THEN 'malformed'
            WHEN json_type(j, '$.common.mid') IS DISTINCT FROM 'VARCHAR' OR (j ->> '$.common.mid') = '' THEN 'no_device'
            WHEN NOT regexp_full_match(coalesce(CAST(j -> '$.ts' AS VARCHAR), ''), '[0-9]{13}') THEN 'bad_time'
       END AS reason
FROM (SELECT *, CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN CAST(line AS JSON) END AS j FROM app_log)
