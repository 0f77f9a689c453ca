-- The page views by user, with the system cut at its first space and the search term, if any.
SELECT seq, ts, coalesce(common.uid, 'home') AS uid, string_split(common.os, ' ')[1] AS os, common.ch, common.md,
       common.ba, if(page.item_type = 'keyword', page.item, NULL) AS term
FROM page_log
WHERE common.uid IS DISTINCT FROM ''
