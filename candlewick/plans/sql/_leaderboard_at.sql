-- Brute-force trailing-day top ten at every as_of_ms of the outer CTE times.
SELECT as_of_ms, CAST(rank AS INTEGER) AS rank, name, sum_volume, close FROM (
  SELECT s.as_of_ms, s.name, s.sum_volume, k.close,
         row_number() OVER (PARTITION BY s.as_of_ms ORDER BY s.sum_volume DESC, s.name) AS rank
  FROM (SELECT t.as_of_ms, u.name, sum(u.volume) AS sum_volume
        FROM times t JOIN usable u
          ON u.close_time_ms < t.as_of_ms AND (u.close_time_ms // 1000) > (t.as_of_ms // 1000) - 86400
        GROUP BY t.as_of_ms, u.name) s
  JOIN (SELECT t.as_of_ms, u.name, max(u.close) AS close
        FROM times t JOIN usable u ON u.close_time_ms < t.as_of_ms
        JOIN (SELECT t2.as_of_ms, u2.name, max(u2.close_time_ms) AS mt
              FROM times t2 JOIN usable u2 ON u2.close_time_ms < t2.as_of_ms GROUP BY t2.as_of_ms, u2.name) m
          ON m.as_of_ms = t.as_of_ms AND m.name = u.name AND u.close_time_ms = m.mt
        GROUP BY t.as_of_ms, u.name) k
    ON k.as_of_ms = s.as_of_ms AND k.name = s.name)
WHERE rank <= 10
