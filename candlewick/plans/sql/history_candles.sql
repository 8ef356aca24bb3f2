-- Rows at the newest tick whose open time is no name's newest open time.
WITH usable AS ({usable}),
params AS (SELECT max(close_time_ms) + 5001 AS as_of FROM usable),
c AS (SELECT u.* FROM usable u, params p WHERE u.close_time_ms < p.as_of)
SELECT id, name, open_time_ms, open, high, low, close, volume, close_time_ms FROM c
WHERE open_time_ms NOT IN (SELECT max(open_time_ms) FROM c GROUP BY name)
