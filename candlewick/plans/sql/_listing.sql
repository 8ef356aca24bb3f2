-- One row per element of the symbols array of each decodable listing response.
SELECT r.response_id, r.fetched_ms, CAST(g.pos - 1 AS INTEGER) AS pos,
       json_extract_string(r.els[g.pos], '$.symbol') AS symbol
FROM (SELECT response_id, fetched_ms, json_extract(j, '$.symbols[*]') AS els
      FROM (SELECT response_id, fetched_ms, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
            FROM exchange_info)
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.symbols') = 'ARRAY') r,
     generate_series(1, len(r.els)) g(pos)
