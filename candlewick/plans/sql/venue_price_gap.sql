-- Each hour's perpetual contracts with the newest finite close of the same coin, from an as-of join.
WITH ticks AS ({tick_rows}),
usable AS (
  SELECT name, close, close_time_ms FROM ({usable}) u UNION ALL SELECT name, close, close_time_ms FROM ticks),
closes AS ({closes}),
contracts AS (SELECT *, left(name, length(name) - 5) || 'USDT' AS symbol FROM ({hourly_snapshot}) h WHERE name LIKE '%-PERP')
SELECT snapshot_hour, h.name, last, c.close AS candle_close, snapshot_ms - c.close_time_ms AS age_ms,
       CASE WHEN last <> 0 AND c.close <> 0 THEN last / c.close - 1 END AS gap
FROM contracts h ASOF JOIN closes c ON c.name = h.symbol AND c.close_time_ms < h.snapshot_ms
