SELECT DISTINCT mid, ts, common.*, page.* FROM page_log
