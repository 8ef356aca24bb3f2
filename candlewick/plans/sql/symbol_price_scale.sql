-- 10^pricePrecision and 10^quantityPrecision of every listed symbol, as integers.
SELECT r.response_id, CAST(g.pos - 1 AS INTEGER) AS pos,
       json_extract_string(r.els[g.pos], '$.symbol') AS symbol,
       TRY_CAST(json_extract(r.els[g.pos], '$.pricePrecision') AS BIGINT) AS price_precision,
       TRY_CAST(trunc(pow(10, TRY_CAST(json_extract(r.els[g.pos], '$.pricePrecision') AS BIGINT))) AS BIGINT) AS price_scale,
       TRY_CAST(trunc(pow(10, TRY_CAST(json_extract(r.els[g.pos], '$.quantityPrecision') AS BIGINT))) AS BIGINT) AS quantity_scale
FROM ({listing_responses}) r, generate_series(1, len(r.els)) g(pos)
