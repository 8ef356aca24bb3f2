-- Brute-force spike alerts at every as_of_ms of the outer CTE times, over the outer CTE usable.
SELECT a.as_of_ms, a.name, a.open_time_ms, a.volume, least(greatest(b.m, b.lo), b.hi) AS avg_vol
FROM (SELECT t.as_of_ms, u.* FROM times t JOIN usable u ON u.close_time_ms < t.as_of_ms) a
JOIN (SELECT DISTINCT as_of_ms, lt FROM (
        SELECT t.as_of_ms, max(u.open_time_ms) AS lt
        FROM times t JOIN usable u ON u.close_time_ms < t.as_of_ms GROUP BY t.as_of_ms, u.name)) l
  ON l.as_of_ms = a.as_of_ms AND l.lt = a.open_time_ms
JOIN (SELECT c.as_of_ms, c.name, avg(c.volume) AS m, min(c.volume) AS lo, max(c.volume) AS hi,
             stddev_pop(c.volume) AS sd
      FROM (SELECT t.as_of_ms, u.* FROM times t JOIN usable u
              ON u.close_time_ms < t.as_of_ms AND (u.close_time_ms // 1000) > (t.as_of_ms // 1000) - 9000) c
      WHERE NOT EXISTS (
        SELECT 1 FROM (SELECT t.as_of_ms, max(u.open_time_ms) AS lt
                       FROM times t JOIN usable u ON u.close_time_ms < t.as_of_ms GROUP BY t.as_of_ms, u.name) x
        WHERE x.as_of_ms = c.as_of_ms AND x.lt = c.open_time_ms)
      GROUP BY c.as_of_ms, c.name) b
  ON b.as_of_ms = a.as_of_ms AND b.name = a.name
WHERE a.volume > least(greatest(b.m, b.lo), b.hi) + 3 * b.sd
