WITH news AS (
    SELECT seq, uid, if(seq = min(seq) OVER (PARTITION BY uid, os), os, NULL) AS os,
           if(seq = min(seq) OVER (PARTITION BY uid, ch), ch, NULL) AS ch,
           if(seq = min(seq) OVER (PARTITION BY uid, md), md, NULL) AS md,
           if(seq = min(seq) OVER (PARTITION BY uid, ba), ba, NULL) AS ba,
           if(seq = min(seq) OVER (PARTITION BY uid, term), term, NULL) AS term
    FROM ${user_page_views})
SELECT seq, uid, count(*) OVER so_far AS pv,
       coalesce(array_to_string(list_sort(list(os) FILTER (os IS NOT NULL) OVER so_far), ','), '') AS os,
       coalesce(array_to_string(list_sort(list(ch) FILTER (ch IS NOT NULL) OVER so_far), ','), '') AS ch,
       coalesce(array_to_string(list_sort(list(md) FILTER (md IS NOT NULL) OVER so_far), ','), '') AS md,
       coalesce(array_to_string(list_sort(list(ba) FILTER (ba IS NOT NULL) OVER so_far), ','), '') AS ba,
       count(term) OVER so_far AS term_count
FROM news
WINDOW so_far AS (PARTITION BY uid ORDER BY seq)
