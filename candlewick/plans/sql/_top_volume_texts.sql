-- Top-volume message at every as_of_ms of the outer CTE times.
SELECT t.as_of_ms,
  'Binance Top 10 Volume' || chr(10) || printf('%10s %12s %12s ', 'name', 'volume in M', 'close') || chr(10)
  || coalesce(string_agg(l.line, '' ORDER BY l.rank), '') AS text
FROM times t LEFT JOIN (
  SELECT as_of_ms, rank,
    printf('%10s', name) || ' '
    || CASE WHEN sum_volume IS NULL THEN printf('%12s', 'null') ELSE printf('%12.4f', sum_volume / 1000000) END || ' '
    || CASE WHEN close IS NULL THEN printf('%12s', 'null') ELSE printf('%12.4f', close) END || ' ' || chr(10) AS line
  FROM ({leaderboard_at}) b) l ON l.as_of_ms = t.as_of_ms
GROUP BY t.as_of_ms
