-- Every HH:59:59 report time t with min(close) < t <= max(close) of usable candles.
SELECT h - 1000 AS as_of_ms
FROM (SELECT min(close_time_ms) AS lo, max(close_time_ms) AS hi FROM usable) b,
     generate_series(((b.lo + 1000) // 3600000 + 1) * 3600000, ((b.hi + 1000) // 3600000) * 3600000, 3600000) g(h)
