WITH records AS (SELECT DISTINCT line, j, j ->> '$.common.sid' AS sid, ts FROM ${valid_log_records} WHERE NOT has_start),
showings AS (
    SELECT sid, ts, e ->> 'item' AS item, CAST(e ->> 'pos_id' AS INT) AS pos_id, CAST(e ->> 'pos_seq' AS INT) AS pos_seq
    FROM (SELECT sid, ts, unnest(j -> '$.displays[*]') AS e FROM records)),
taps AS (
    SELECT sid, ts, j ->> '$.page.item' AS item, CAST(j ->> '$.page.from_pos_id' AS INT) AS pos_id,
           CAST(j ->> '$.page.from_pos_seq' AS INT) AS pos_seq
    FROM records WHERE (j ->> '$.page.page_id') = 'good_detail'),
marked AS (
    SELECT pos_id, pos_seq,
           EXISTS (FROM taps t WHERE t.sid = s.sid AND t.item = s.item AND t.pos_id = s.pos_id AND t.pos_seq = s.pos_seq
                                 AND t.ts - s.ts BETWEEN 1 AND 1800000) AS tapped
    FROM showings s)
SELECT pos_id, pos_seq, count(*) AS shown_count, count(*) FILTER (tapped) AS tapped_count,
       tapped_count / shown_count AS tap_rate
FROM marked
GROUP BY pos_id, pos_seq
