-- Spike alerts at the newest tick (newest usable close + 5001 ms), shared latest set.
WITH usable AS ({usable}),
params AS (SELECT max(close_time_ms) + 5001 AS as_of FROM usable),
c AS (SELECT u.* FROM usable u, params p WHERE u.close_time_ms < p.as_of),
l AS (SELECT DISTINCT max(open_time_ms) AS t FROM c GROUP BY name),
b AS (
  SELECT name, avg(volume) AS m, min(volume) AS lo, max(volume) AS hi, stddev_pop(volume) AS sd
  FROM c, params p
  WHERE open_time_ms NOT IN (SELECT t FROM l)
    AND (close_time_ms // 1000) > (p.as_of // 1000) - 9000
  GROUP BY name)
SELECT a.name, a.open_time_ms, a.volume, least(greatest(b.m, b.lo), b.hi) AS avg_vol
FROM c a JOIN b ON a.name = b.name
WHERE a.open_time_ms IN (SELECT t FROM l)
  AND a.volume > least(greatest(b.m, b.lo), b.hi) + 3 * b.sd
