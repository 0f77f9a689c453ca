SELECT uid, count(*) AS pv, min(ts) AS first_ts, max(ts) AS last_ts,
       list_sort(list_distinct(list(os))) AS os, list_sort(list_distinct(list(ch))) AS ch,
       list_sort(list_distinct(list(md))) AS md, list_sort(list_distinct(list(ba))) AS ba,
       list_sort(list_distinct(list(term))) AS search_items
FROM ${user_page_views}
GROUP BY uid
