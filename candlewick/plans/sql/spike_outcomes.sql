-- Alerts on the just-closed candle with the last close before the alert, one hour and 24 hours later.
WITH usable AS ({usable}),
times AS (SELECT DISTINCT close_time_ms + 5001 AS as_of_ms FROM usable),
closes AS ({closes}),
alerts AS (SELECT DISTINCT as_of_ms, name, open_time_ms FROM ({spikes_at}) s WHERE as_of_ms = open_time_ms + 185000),
priced AS (
  SELECT a.*, p.close AS price, h.close AS after_1h, d.close AS after_24h, (SELECT max(as_of_ms) FROM times) AS last_ms
  FROM alerts a
  ASOF LEFT JOIN closes p ON p.name = a.name AND p.close_time_ms < a.as_of_ms
  ASOF LEFT JOIN closes h ON h.name = a.name AND h.close_time_ms < a.as_of_ms + 3600000
  ASOF LEFT JOIN closes d ON d.name = a.name AND d.close_time_ms < a.as_of_ms + 86400000)
SELECT as_of_ms, name, open_time_ms, price,
       CASE WHEN as_of_ms + 3600000 <= last_ms AND price <> 0 THEN after_1h / price - 1 END AS change_1h,
       CASE WHEN as_of_ms + 86400000 <= last_ms AND price <> 0 THEN after_24h / price - 1 END AS change_24h
FROM priced
