-- Every change to a routing rule, with the rule's fields.
SELECT seq, kind, op, ts_ms, unnest(CASE WHEN op = 'd' THEN before ELSE after END) FROM route_config
