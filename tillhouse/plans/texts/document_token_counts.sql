SELECT lower(word) AS token, count(*) AS token_count, count(DISTINCT doc_id) AS doc_count
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS word FROM documents)
GROUP BY ALL
