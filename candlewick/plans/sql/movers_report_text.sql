-- Top five one-hour gainers of the current snapshot, as text.
WITH cur AS ({current_snapshot}),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY change_1h DESC, name) AS INTEGER) AS rank, * FROM cur)
SELECT (SELECT max(snapshot_ms // 3600000) * 3600000 FROM ({snapshot_elements_any}) x) AS snapshot_hour,
  'FTX Top 5 Gains 1H' || chr(10) || printf('%12s %10s %14s%% %14s%% ', 'name', 'last', '1hChange', '24hChange') || chr(10)
  || coalesce((SELECT string_agg({movers_text}, '' ORDER BY rank) FROM ranked WHERE rank <= 5), '') AS text
