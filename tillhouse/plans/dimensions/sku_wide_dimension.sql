SELECT s.id AS sku_id, s.sku_name, s.spu_id, m.spu_name, s.tm_id AS trademark_id, t.name AS trademark_name,
       s.category3_id, c3.name AS category3_name, c3.parent_id AS category2_id, c2.name AS category2_name,
       c2.parent_id AS category1_id, c1.name AS category1_name, c1.id IS NOT NULL AS full_path
FROM dim_sku_info s
LEFT JOIN dim_spu_info m ON m.id = s.spu_id
LEFT JOIN dim_base t ON t.kind = 'trademark' AND t.id = s.tm_id
LEFT JOIN dim_base c3 ON c3.kind = 'category3' AND c3.id = s.category3_id
LEFT JOIN dim_base c2 ON c2.kind = 'category2' AND c2.id = c3.parent_id
LEFT JOIN dim_base c1 ON c1.kind = 'category1' AND c1.id = c2.parent_id
