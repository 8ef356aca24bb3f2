-- Listing times and stored candles of every USDT symbol that is listed or stored.
WITH l AS (SELECT symbol, min(fetched_ms) AS a, max(fetched_ms) AS b FROM ({listing}) x
           WHERE suffix(symbol, 'USDT') GROUP BY symbol),
c AS (SELECT name, count(DISTINCT open_time_ms) AS n, min(open_time_ms) AS a, max(open_time_ms) AS b FROM candles GROUP BY name)
SELECT coalesce(l.symbol, c.name) AS symbol, l.a AS first_listed_ms, l.b AS last_listed_ms,
  coalesce(l.symbol IN (SELECT symbol FROM ({universe}) u), false) AS listed_now,
  coalesce(c.n, 0) AS n_candles, c.a AS first_open_ms, c.b AS last_open_ms
FROM l FULL JOIN c ON l.symbol = c.name
