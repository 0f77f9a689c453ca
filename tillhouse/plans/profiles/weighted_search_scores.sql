-- The age band scores of each preference class at the weight 0.15.
SELECT class_name, COLUMNS('search_')::DOUBLE
FROM (VALUES ('时尚与潮流', 0.135, 0.105, 0.075, 0.045, 0.03, 0.015), ('性价比', 0.03, 0.06, 0.09, 0.105, 0.12, 0.12),
             ('健康与养生', 0.015, 0.03, 0.06, 0.09, 0.12, 0.105), ('家庭与育儿', 0.015, 0.03, 0.06, 0.09, 0.12, 0.105),
             ('科技与数码', 0.12, 0.09, 0.06, 0.045, 0.03, 0.015), ('学习与发展', 0.06, 0.075, 0.09, 0.105, 0.12, 0.105))
     scores(class_name, search_18_24, search_25_29, search_30_34, search_35_39, search_40_49, search_50)
