-- Top ten names by trailing-day volume at the newest HH:59:59, with latest close.
-- Written as the self-join of window rows to each name's arg-max close.
WITH usable AS ({usable}),
params AS (SELECT ((max(close_time_ms) + 1000) // 3600000) * 3600000 - 1000 AS as_of FROM usable),
c AS (SELECT u.* FROM usable u, params p WHERE u.close_time_ms < p.as_of),
newest AS (
  SELECT name, max(close_time_ms) AS t FROM c GROUP BY name),
closes AS (
  SELECT c.name, max(c.close) AS close
  FROM c JOIN newest n ON c.name = n.name AND c.close_time_ms = n.t
  GROUP BY c.name),
w AS (SELECT c.* FROM c, params p WHERE (close_time_ms // 1000) > (p.as_of // 1000) - 86400),
sums AS (SELECT name, sum(volume) AS sum_volume FROM w GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY s.sum_volume DESC, s.name) AS INTEGER) AS rank,
       s.name, s.sum_volume, k.close
FROM sums s JOIN closes k ON s.name = k.name
ORDER BY rank
LIMIT 10
