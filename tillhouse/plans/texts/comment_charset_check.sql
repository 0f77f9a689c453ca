WITH counted AS (
    SELECT id, NOT regexp_matches(txt, '[^\x00-\x20]') AS is_blank,
           length(translate(regexp_replace(txt, '[一-龥A-Za-z0-9]', '', 'g'),
                            '[]-_+{}:<>`?!~@#$%^&*()"·—‘“…、。【】！（），：；￥', '')) AS bad_chars
    FROM (SELECT id, coalesce(image['comment_txt'], '') AS txt FROM ${latest_images} WHERE source_table = 'comment_info'))
SELECT id, is_blank, NOT is_blank AND bad_chars = 0 AS is_clean, bad_chars FROM counted
