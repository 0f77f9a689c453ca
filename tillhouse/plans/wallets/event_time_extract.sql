SELECT seq, time_field, if(regexp_full_match(chosen, '[0-9]{1,12}'), TRY_CAST(chosen AS BIGINT) * 1000, 0) AS event_ms,
       ts_ms - nullif(event_ms, 0) AS lag_ms
FROM (SELECT seq, ts_ms, coalesce(after['block_timestamp'], after['timestamp']) AS chosen,
             CASE WHEN after['block_timestamp'] IS NOT NULL THEN 'block_timestamp'
                  WHEN after['timestamp'] IS NOT NULL THEN 'timestamp' ELSE 'none' END AS time_field
      FROM db_changes WHERE source['table'] = 'wallet_transfer')
