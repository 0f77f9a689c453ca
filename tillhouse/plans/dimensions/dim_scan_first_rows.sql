SELECT id AS row_key, row_number() OVER (ORDER BY id)::INT AS scan_position, * EXCLUDE (id)
FROM dim_sku_info
ORDER BY id
LIMIT 100
