-- Trailing-day rows at the newest HH:59:59, each with its name's latest close over all history.
WITH usable AS ({usable}),
params AS (SELECT ((max(close_time_ms) + 1000) // 3600000) * 3600000 - 1000 AS as_of FROM usable),
c AS (SELECT u.* FROM usable u, params p WHERE u.close_time_ms < p.as_of),
m AS (SELECT name, max(close_time_ms) AS t FROM c GROUP BY name),
k AS (SELECT c.name, max(c.close) AS latest_close FROM c JOIN m ON c.name = m.name AND c.close_time_ms = m.t GROUP BY c.name)
SELECT c.id, c.name, c.open_time_ms, c.volume, k.latest_close
FROM c JOIN k ON c.name = k.name, params p
WHERE (c.close_time_ms // 1000) > (p.as_of // 1000) - 86400
