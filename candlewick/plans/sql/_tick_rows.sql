-- Tick candles appended to the store: first response per new (name, open_time_ms).
SELECT name, open_time_ms, open, high, low, close, volume, close_time_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY name, open_time_ms ORDER BY response_id, pos) AS k
  FROM ({typed_klines}) t
  WHERE candle_limit = 1 AND reason IS NULL
    AND NOT EXISTS (SELECT 1 FROM candles c WHERE c.name = t.name AND c.open_time_ms = t.open_time_ms))
WHERE k = 1
