SELECT seq, pos::INT AS pos, id, '0x' || substring(data, 3 + 64 * pos, 64) AS word
FROM (SELECT seq, after['id'] AS id, after['data'] AS data, unnest(range((length(after['data']) - 2) // 64)) AS pos
      FROM db_changes WHERE source['table'] = 'wallet_transfer')
