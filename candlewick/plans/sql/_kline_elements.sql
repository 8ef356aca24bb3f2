-- One row per element of each kline response that is a JSON array of arrays.
SELECT k.response_id, k.symbol, k.fetched_ms, k.candle_limit,
       CAST(len(k.els) AS INTEGER) AS size, CAST(g.pos - 1 AS INTEGER) AS pos,
       json_extract_string(k.els[g.pos], '$[*]') AS slots
FROM (SELECT response_id, symbol, fetched_ms, candle_limit,
             json_extract(CASE WHEN json_valid(payload) THEN payload::JSON END, '$[*]') AS els
      FROM kline_payloads
      WHERE json_type(CASE WHEN json_valid(payload) THEN payload::JSON END) = 'ARRAY') k,
     generate_series(1, len(k.els)) g(pos)
WHERE coalesce(list_bool_and(list_transform(k.els, lambda e: json_type(e) = 'ARRAY')), true)
