-- Digest: futures top volume, then top five one-hour gainers, then top five one-hour losers.
WITH cur AS ({current_snapshot}),
by_vol AS (SELECT CAST(row_number() OVER (ORDER BY volume DESC, name) AS INTEGER) AS rank, * FROM cur),
up AS (SELECT CAST(row_number() OVER (ORDER BY change_1h DESC, name) AS INTEGER) AS rank, * FROM cur),
down AS (SELECT CAST(row_number() OVER (ORDER BY change_1h ASC, name) AS INTEGER) AS rank, * FROM cur)
SELECT (SELECT max(snapshot_ms // 3600000) * 3600000 FROM ({snapshot_elements_any}) x) AS snapshot_hour,
  'FTX Top 10 Volume' || chr(10) || printf('%12s %12s %12s ', 'name', 'last', 'volume in M') || chr(10)
  || coalesce((SELECT string_agg(printf('%12s', name) || ' ' || printf('%12.4f', last) || ' '
                                 || printf('%12.2f', volume / 1000000) || 'M ' || chr(10), '' ORDER BY rank)
               FROM by_vol WHERE rank <= 10), '')
  || 'FTX Top 5 Gains 1H' || chr(10) || printf('%12s %10s %14s%% %14s%% ', 'name', 'last', '1hChange', '24hChange') || chr(10)
  || coalesce((SELECT string_agg({movers_text}, '' ORDER BY rank) FROM up WHERE rank <= 5), '')
  || 'FTX Top 5 Loss 1H' || chr(10) || printf('%12s %10s %14s%% %14s%% ', 'name', 'last', '1hChange', '24hChange') || chr(10)
  || coalesce((SELECT string_agg({movers_text}, '' ORDER BY rank) FROM down WHERE rank <= 5), '') AS text
