SELECT epoch_ms(start_ms)::VARCHAR AS stt, lower(word) AS keyword, left(stt, 10) AS cur_date, count(*) AS keyword_count
FROM (SELECT ts // 3000 * 3000 AS start_ms, unnest(regexp_extract_all(page.item, '[\p{L}\p{N}]+')) AS word
      FROM page_log WHERE page.last_page_id = 'search' AND page.item_type = 'keyword')
GROUP BY start_ms, keyword
