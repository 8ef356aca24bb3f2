-- First stored copy (smallest id) per name and open time.
SELECT id, name, open_time_ms, open, high, low, close, volume, close_time_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY name, open_time_ms ORDER BY id) AS k
  FROM candles WHERE open_time_ms IS NOT NULL)
WHERE k = 1
