SELECT p.seq, p.mid, p.page.item AS sku_id, s.id IS NOT NULL AS found, s.sku_name, s.spu_id, s.price, p.ts
FROM page_log p LEFT JOIN dim_sku_info s ON s.id = p.page.item
WHERE p.page.item_type = 'sku_id' AND p.page.item IS NOT NULL
