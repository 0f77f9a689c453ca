-- The names of the finest categories, each with its top category and preference class.
SELECT c3.name AS term, c1.name AS b1_category, d.search_category AS class_name
FROM dim_base c3
JOIN dim_base c2 ON c2.kind = 'category2' AND c2.id = c3.parent_id
JOIN dim_base c1 ON c1.kind = 'category1' AND c1.id = c2.parent_id
LEFT JOIN category_compare_dic d ON d.category_name = c1.name
WHERE c3.kind = 'category3'
QUALIFY row_number() OVER (PARTITION BY c3.name ORDER BY c3.id DESC, d.id) = 1
