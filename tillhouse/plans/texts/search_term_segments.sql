-- A pattern's alternatives are tried in order, so the longest words come first.
WITH pattern AS (
    SELECT coalesce(string_agg(word || '|', '' ORDER BY length(word) DESC), '')
           || '[一-龥]|(?:[^\P{L}一-龥]|\p{N})+' AS alternatives
    FROM word_lists WHERE list_name = 'lexicon' AND regexp_full_match(word, '[一-龥]+')),
terms AS (SELECT DISTINCT page.item AS term FROM page_log WHERE page.item_type = 'keyword')
SELECT term, (generate_subscripts(segments, 1) - 1)::INT AS pos, lower(unnest(segments)) AS keyword
FROM (SELECT term, regexp_extract_all(term, (FROM pattern)) AS segments FROM terms)
