SELECT if(lower(mid) = 'mid_0', '9001', printf('%04d', ('0x' || right(md5(mid), 3))::INT % 128)) AS bucket,
       sum(n)::BIGINT AS row_count, count(*) AS key_count, max(n) AS top_key_rows,
       row_count / (SELECT count(*) FROM page_log) AS row_share
FROM (SELECT mid, count(*) AS n FROM page_log GROUP BY mid)
GROUP BY bucket
