-- Trailing-day top ten over the store at each HH:59:59 whose hour holds a tick close and that the store reaches.
WITH ticks AS ({tick_rows}),
usable AS (
  SELECT name, open_time_ms, close, volume, close_time_ms FROM ({usable}) u
  UNION ALL SELECT name, open_time_ms, close, volume, close_time_ms FROM ticks),
times AS (
  SELECT DISTINCT (close_time_ms // 3600000 + 1) * 3600000 - 1000 AS as_of_ms FROM ticks
  WHERE (close_time_ms // 3600000 + 1) * 3600000 - 1000 <= (SELECT max(close_time_ms) FROM usable))
SELECT * FROM ({leaderboard_at}) b
