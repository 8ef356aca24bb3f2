-- Close of the row with the greatest close time per name (greatest non-null close among ties).
WITH usable AS ({usable}),
m AS (SELECT name, max(close_time_ms) AS t FROM usable GROUP BY name)
SELECT m.name, m.t AS close_time_ms, max(u.close) AS close
FROM m JOIN usable u ON u.name = m.name AND u.close_time_ms = m.t
GROUP BY m.name, m.t
