-- Brute force: every candidate with its baseline at every tick time and lookback, then each threshold.
WITH usable AS ({usable}),
times AS (SELECT DISTINCT close_time_ms + 5001 AS as_of_ms FROM usable),
closes AS ({closes}),
settings AS (SELECT CAST(l AS BIGINT) AS lookback_s, CAST(k AS INTEGER) AS k FROM unnest([3600, 9000, 86400]) a(l), range(0, 7) b(k)),
latest AS (
  SELECT DISTINCT as_of_ms, open_time_ms FROM (
    SELECT t.as_of_ms, max(u.open_time_ms) AS open_time_ms
    FROM times t JOIN usable u ON u.close_time_ms < t.as_of_ms GROUP BY t.as_of_ms, u.name)),
judged AS (
  SELECT DISTINCT t.as_of_ms, u.name, u.open_time_ms, u.volume
  FROM times t JOIN usable u ON u.open_time_ms = t.as_of_ms - 185000 AND u.close_time_ms < t.as_of_ms
  SEMI JOIN latest l ON l.as_of_ms = t.as_of_ms AND l.open_time_ms = u.open_time_ms),
baseline AS (
  SELECT j.as_of_ms, j.name, s.lookback_s, least(greatest(avg(u.volume), min(u.volume)), max(u.volume)) AS m, stddev_pop(u.volume) AS sd
  FROM (SELECT DISTINCT as_of_ms, name FROM judged) j CROSS JOIN (SELECT DISTINCT lookback_s FROM settings) s
  JOIN usable u ON u.name = j.name AND u.close_time_ms < j.as_of_ms AND u.close_time_ms // 1000 > j.as_of_ms // 1000 - s.lookback_s
  ANTI JOIN latest l ON l.as_of_ms = j.as_of_ms AND l.open_time_ms = u.open_time_ms
  GROUP BY j.as_of_ms, j.name, s.lookback_s),
alerts AS (
  SELECT DISTINCT s.lookback_s, s.k, j.as_of_ms, j.name, j.open_time_ms
  FROM judged j JOIN baseline b ON b.as_of_ms = j.as_of_ms AND b.name = j.name
  JOIN settings s ON s.lookback_s = b.lookback_s AND j.volume > b.m + s.k * b.sd),
priced AS (
  SELECT a.*, p.close AS price, h.close AS after_1h, d.close AS after_24h, (SELECT max(as_of_ms) FROM times) AS last_ms
  FROM alerts a
  ASOF LEFT JOIN closes p ON p.name = a.name AND p.close_time_ms < a.as_of_ms
  ASOF LEFT JOIN closes h ON h.name = a.name AND h.close_time_ms < a.as_of_ms + 3600000
  ASOF LEFT JOIN closes d ON d.name = a.name AND d.close_time_ms < a.as_of_ms + 86400000),
changes AS (
  SELECT lookback_s, k, CASE WHEN as_of_ms + 3600000 <= last_ms AND price <> 0 THEN after_1h / price - 1 END AS c1,
         CASE WHEN as_of_ms + 86400000 <= last_ms AND price <> 0 THEN after_24h / price - 1 END AS c24
  FROM priced)
SELECT s.lookback_s, s.k, count(c.k) AS n_alerts, count(c1) AS n_1h, avg(c1) AS mean_change_1h, avg(abs(c1)) AS mean_abs_change_1h,
       count(c24) AS n_24h, avg(c24) AS mean_change_24h, avg(abs(c24)) AS mean_abs_change_24h
FROM settings s LEFT JOIN changes c USING (lookback_s, k) GROUP BY s.lookback_s, s.k
