-- Fixed-width line of each spike alert at the newest tick.
WITH usable AS ({usable}),
times AS (SELECT max(close_time_ms) + 5001 AS as_of_ms FROM usable)
SELECT name, open_time_ms,
  printf('%10s', name) || ' '
  || CASE WHEN volume IS NULL THEN printf('%14s', 'null') ELSE printf('%14.4f', volume / 1000000) END || ' '
  || CASE WHEN avg_vol IS NULL THEN printf('%14s', 'null') ELSE printf('%14.4f', avg_vol / 1000000) END || ' ' || chr(10) AS line
FROM ({spikes_at}) s
