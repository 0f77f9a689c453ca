WITH pairs AS (
    SELECT u.seq, m.seq AS sup_seq, u.after AS person, m.after AS body, u.ts_ms,
           DATE '1970-01-01' + TRY_CAST(u.after['birthday'] AS INT) AS born
    FROM db_changes u JOIN db_changes m ON m.after['uid'] = u.after['id'] AND abs(u.ts_ms - m.ts_ms) <= 300000
    WHERE u.source['table'] = 'user_info' AND m.source['table'] = 'user_info_sup_msg' AND u.after['id'] <> '')
SELECT seq, sup_seq, person['id'] AS uid, person['name'] AS uname, person['user_level'] AS user_level,
       person['login_name'] AS login_name, person['phone_num'] AS phone_num, person['email'] AS email,
       coalesce(person['gender'], 'home') AS gender, born::VARCHAR AS birthday,
       (2025 - year(born) - if(month(born) > 3, 1, 0))::INT AS age, (year(born) // 10 * 10)::INT AS decade,
       ['摩羯座', '水瓶座', '双鱼座', '白羊座', '金牛座', '双子座', '巨蟹座', '狮子座', '处女座', '天秤座', '天蝎座', '射手座', '摩羯座']
           [month(born) + if(day(born) >= [20, 19, 21, 20, 21, 22, 23, 23, 23, 24, 23, 22][month(born)], 1, 0)]
           AS zodiac_sign,
       body['height'] AS height, body['unit_height'] AS unit_height, body['weight'] AS weight,
       body['unit_weight'] AS unit_weight, ts_ms
FROM pairs
