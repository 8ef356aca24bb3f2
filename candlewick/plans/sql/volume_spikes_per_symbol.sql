-- Spike alerts at the newest tick, each name against its own newest open time.
WITH usable AS ({usable}),
params AS (SELECT max(close_time_ms) + 5001 AS as_of FROM usable),
c AS (SELECT u.* FROM usable u, params p WHERE u.close_time_ms < p.as_of),
l AS (SELECT name, max(open_time_ms) AS t FROM c GROUP BY name),
b AS (
  SELECT c.name, avg(volume) AS m, min(volume) AS lo, max(volume) AS hi, stddev_pop(volume) AS sd
  FROM c JOIN l ON c.name = l.name, params p
  WHERE c.open_time_ms <> l.t
    AND (close_time_ms // 1000) > (p.as_of // 1000) - 9000
  GROUP BY c.name)
SELECT a.name, a.open_time_ms, a.volume, least(greatest(b.m, b.lo), b.hi) AS avg_vol
FROM c a JOIN l ON a.name = l.name AND a.open_time_ms = l.t
JOIN b ON a.name = b.name
WHERE a.volume > least(greatest(b.m, b.lo), b.hi) + 3 * b.sd
