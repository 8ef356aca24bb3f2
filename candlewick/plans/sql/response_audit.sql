-- Each response with its outcome, and whether an equal one landed before.
WITH klines AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j,
         row_number() OVER (PARTITION BY symbol, fetched_ms, candle_limit, payload ORDER BY response_id) > 1 AS again
  FROM kline_payloads),
listings AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j,
         row_number() OVER (PARTITION BY fetched_ms, payload ORDER BY response_id) > 1 AS again
  FROM exchange_info),
snapshots AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j,
         row_number() OVER (PARTITION BY fetched_ms, payload ORDER BY response_id) > 1 AS again
  FROM futures_snapshots),
judged AS (
  SELECT 'kline_payloads' AS source, fetched_ms, j, again,
         CASE WHEN json_type(j) = 'ARRAY' AND NOT EXISTS (
                SELECT 1 FROM unnest(json_extract(j, '$[*]')) e(x) WHERE json_type(x) <> 'ARRAY')
              THEN CAST(json_array_length(j) AS BIGINT) - 1 END AS n
  FROM klines
  UNION ALL
  SELECT 'exchange_info', fetched_ms, j, again,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.symbols') = 'ARRAY' THEN json_array_length(j, '$.symbols') END
  FROM listings
  UNION ALL
  SELECT 'futures_snapshots', fetched_ms, j, again,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.result') = 'ARRAY' THEN json_array_length(j, '$.result') END
  FROM snapshots)
SELECT source, CAST(make_timestamp((fetched_ms // 86400000) * 86400000000) AS DATE) AS day,
       CASE WHEN n > 0 THEN 'ok' WHEN n IS NOT NULL THEN 'empty' WHEN json_type(j) = 'OBJECT' THEN 'error' ELSE 'broken' END AS outcome,
       count(*) AS n_responses, CAST(count(*) FILTER (WHERE again) AS BIGINT) AS n_repeated
FROM judged GROUP BY ALL
