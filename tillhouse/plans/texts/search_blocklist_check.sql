SELECT term, EXISTS (FROM word_lists WHERE list_name = 'sensitive' AND word = term) AS is_sensitive, views, devices
FROM (SELECT page.item AS term, count(*) AS views, count(DISTINCT mid) AS devices
      FROM page_log WHERE page.item_type = 'keyword' AND page.item <> '' GROUP BY ALL)
