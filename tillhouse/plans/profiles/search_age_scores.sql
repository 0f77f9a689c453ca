SELECT term, views, b1_category, coalesce(class_name, 'unknown') AS search_category, coalesce(COLUMNS('search_[0-9]'), 0)
FROM (SELECT page.item AS term, count(*) AS views
      FROM page_log WHERE page.item_type = 'keyword' AND page.item IS NOT NULL GROUP BY ALL)
LEFT JOIN ${search_term_classes} USING (term)
LEFT JOIN ${weighted_search_scores} USING (class_name)
