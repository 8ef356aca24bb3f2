-- Unusual-volume message at every as_of_ms of the outer CTE times.
SELECT t.as_of_ms,
  'Binance Unusual Volume 3*sd' || chr(10) || printf('%10s %15s %15s ', 'name', '3min_vol(M)', 'avg50_vol(M)') || chr(10)
  || coalesce(string_agg(l.line, '' ORDER BY l.name, l.open_time_ms), '') AS text
FROM times t LEFT JOIN (
  SELECT as_of_ms, name, open_time_ms,
    printf('%10s', name) || ' '
    || CASE WHEN volume IS NULL THEN printf('%14s', 'null') ELSE printf('%14.4f', volume / 1000000) END || ' '
    || CASE WHEN avg_vol IS NULL THEN printf('%14s', 'null') ELSE printf('%14.4f', avg_vol / 1000000) END || ' ' || chr(10) AS line
  FROM ({spikes_at}) s) l ON l.as_of_ms = t.as_of_ms
GROUP BY t.as_of_ms
