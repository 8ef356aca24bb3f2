-- Candles from the cutoff on, and older usable ones that are the newest of their symbol or open at such a time.
WITH usable AS ({usable}),
c AS (SELECT max(close_time_ms) + 1 - 172800000 AS cutoff FROM usable),
older AS (SELECT * FROM usable, c WHERE close_time_ms < cutoff)
SELECT id, name, open_time_ms, open, high, low, close, volume, close_time_ms FROM candles, c
WHERE cutoff IS NULL OR close_time_ms >= cutoff
   OR (id IN (SELECT id FROM older) AND open_time_ms IN (SELECT max(open_time_ms) FROM older GROUP BY name))
   OR id IN (SELECT o.id FROM older o JOIN (SELECT name, max(close_time_ms) AS m FROM older GROUP BY name) n
             ON n.name = o.name AND n.m = o.close_time_ms)
