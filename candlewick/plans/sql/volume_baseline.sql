-- Spike baseline per name at the newest tick.
WITH usable AS ({usable}),
params AS (SELECT max(close_time_ms) + 5001 AS as_of FROM usable),
c AS (SELECT u.* FROM usable u, params p WHERE u.close_time_ms < p.as_of)
SELECT name, CAST(count(*) AS BIGINT) AS n,
       least(greatest(avg(volume), min(volume)), max(volume)) AS avg_vol, stddev_pop(volume) AS stddev_vol
FROM c, params p
WHERE open_time_ms NOT IN (SELECT max(open_time_ms) FROM c GROUP BY name)
  AND (close_time_ms // 1000) > (p.as_of // 1000) - 9000
GROUP BY name
