-- Usable candles of the trailing day before the newest HH:59:59 report time.
WITH usable AS ({usable}),
params AS (SELECT ((max(close_time_ms) + 1000) // 3600000) * 3600000 - 1000 AS as_of FROM usable)
SELECT u.id, u.name, u.open_time_ms, u.open, u.high, u.low, u.close, u.volume, u.close_time_ms
FROM usable u, params p
WHERE u.close_time_ms < p.as_of AND (u.close_time_ms // 1000) > (p.as_of // 1000) - 86400
