-- Candles of 15 minutes, one hour and one day from the first stored copy of each candle.
WITH d AS (SELECT * FROM ({usable}) u QUALIFY row_number() OVER (PARTITION BY name, open_time_ms ORDER BY id) = 1)
SELECT name, i AS interval_ms, (open_time_ms // i) * i AS open_time_ms,
  arg_min(open, open_time_ms) FILTER (isfinite(open)) AS open, max(high) FILTER (isfinite(high)) AS high,
  min(low) FILTER (isfinite(low)) AS low, arg_max(close, open_time_ms) FILTER (isfinite(close)) AS close,
  sum(volume) AS volume, (d.open_time_ms // i) * i + i - 1 AS close_time_ms, count(*) AS n
FROM d, (VALUES (900000::BIGINT), (3600000), (86400000)) v(i)
GROUP BY name, i, (d.open_time_ms // i)
