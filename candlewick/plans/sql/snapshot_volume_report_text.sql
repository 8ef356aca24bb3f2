-- Futures top-volume message of the current snapshot.
WITH cur AS ({current_snapshot}),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY volume DESC, name) AS INTEGER) AS rank, * FROM cur)
SELECT (SELECT max(snapshot_ms // 3600000) * 3600000 FROM ({snapshot_elements_any}) x) AS snapshot_hour,
  'FTX Top 10 Volume' || chr(10) || printf('%12s %12s %12s ', 'name', 'last', 'volume in M') || chr(10)
  || coalesce((SELECT string_agg(printf('%12s', name) || ' ' || printf('%12.4f', last) || ' '
                                 || printf('%12.2f', volume / 1000000) || 'M ' || chr(10), '' ORDER BY rank)
               FROM ranked WHERE rank <= 10), '') AS text
