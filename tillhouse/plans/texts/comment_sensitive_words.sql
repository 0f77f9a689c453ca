WITH words AS (SELECT DISTINCT lower(trim(word, ' ')) AS word FROM word_lists WHERE list_name = 'sensitive')
SELECT id, coalesce(list(word ORDER BY word) FILTER (word IS NOT NULL), []) AS hit_words,
       count(word)::INT AS hit_count, count(word) > 0 AS flagged
FROM (FROM ${latest_images} WHERE source_table = 'comment_info')
LEFT JOIN words ON word <> '' AND contains(lower(image['comment_txt']), word)
GROUP BY id
