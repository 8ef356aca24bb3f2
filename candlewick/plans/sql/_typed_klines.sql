-- Closed kline elements typed as candles, with the reject reason (NULL when valid).
SELECT *,
  CASE WHEN open_time_ms IS NULL THEN 'open_time'
       WHEN close_time_ms IS NULL THEN 'close_time'
       WHEN volume IS NULL OR NOT isfinite(volume) THEN 'volume'
       WHEN (open IS NOT NULL AND NOT isfinite(open)) OR (high IS NOT NULL AND NOT isfinite(high))
         OR (low IS NOT NULL AND NOT isfinite(low)) OR (close IS NOT NULL AND NOT isfinite(close)) THEN 'price'
  END AS reason
FROM (
  SELECT response_id, fetched_ms, candle_limit, pos, size, symbol AS name,
    CASE WHEN regexp_full_match(trim(slots[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(slots[1]) AS BIGINT) END AS open_time_ms,
    TRY_CAST(slots[2] AS DOUBLE) AS open,
    TRY_CAST(slots[3] AS DOUBLE) AS high,
    TRY_CAST(slots[4] AS DOUBLE) AS low,
    TRY_CAST(slots[5] AS DOUBLE) AS close,
    TRY_CAST(slots[8] AS DOUBLE) AS volume,
    CASE WHEN regexp_full_match(trim(slots[7]), '[+-]?[0-9]+') THEN TRY_CAST(trim(slots[7]) AS BIGINT) END AS close_time_ms
  FROM ({kline_elements}) e
  WHERE pos < size - 1)
