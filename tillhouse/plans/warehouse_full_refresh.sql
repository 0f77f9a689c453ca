-- The traffic summaries read the page views of the raw log, which take the page log's name here.
WITH page_log AS (
    SELECT seq, mid, ts, {uid: uid, vc: vc, ch: ch, ar: ar, is_new: is_new} AS common,
           {page_id: page_id, last_page_id: last_page_id, item: item, item_type: item_type, during_time: during_time} AS page
    FROM ${log_page_table})
SELECT 'dim_sync_job' AS job, 'dim' AS layer, count(*) AS row_count FROM ${dim_sync_job}
UNION ALL SELECT 'log_page_table', 'dwd', count(*) FROM page_log
UNION ALL SELECT 'log_quarantine', 'dwd', count(*) FROM ${log_quarantine}
UNION ALL SELECT 'order_detail_fact', 'dwd', count(*) FROM ${order_detail_fact}
UNION ALL SELECT 'order_cancel_fact', 'dwd', count(*) FROM ${order_cancel_fact}
UNION ALL SELECT 'payment_success_fact', 'dwd', count(*) FROM ${payment_success_fact}
UNION ALL SELECT 'order_refund_fact', 'dwd', count(*) FROM ${order_refund_fact}
UNION ALL SELECT 'comment_fact', 'dwd', count(*) FROM ${comment_fact}
UNION ALL SELECT 'cart_add_fact', 'dwd', count(*) FROM ${cart_add_fact}
UNION ALL SELECT 'cart_user_window', 'dws', count(*) FROM ${cart_user_window}
UNION ALL SELECT 'search_keyword_window', 'dws', count(*) FROM ${search_keyword_window}
UNION ALL SELECT 'traffic_page_view_window', 'dws', count(*) FROM ${traffic_page_view_window}
UNION ALL SELECT 'home_detail_visitor_window', 'dws', count(*) FROM ${home_detail_visitor_window}
UNION ALL SELECT 'user_login_window', 'dws', count(*) FROM ${user_login_window}
