-- The routing rules that stand after all changes.
SELECT * EXCLUDE (seq, op, ts_ms)
FROM (FROM ${rule_changes}
      QUALIFY row_number() OVER (PARTITION BY kind, source_table, CASE WHEN kind = 'fact' THEN source_type END
                                 ORDER BY ts_ms DESC, seq DESC) = 1)
WHERE op <> 'd' AND sink_table IS NOT NULL
