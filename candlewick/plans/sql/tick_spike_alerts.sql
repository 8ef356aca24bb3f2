-- Spike alerts over the store (candles plus tick rows) at each tick row's close + 5001 ms.
WITH ticks AS ({tick_rows}),
usable AS (
  SELECT name, open_time_ms, volume, close_time_ms FROM ({usable}) u
  UNION ALL SELECT name, open_time_ms, volume, close_time_ms FROM ticks),
times AS (SELECT DISTINCT close_time_ms + 5001 AS as_of_ms FROM ticks)
SELECT * FROM ({spikes_at}) s
