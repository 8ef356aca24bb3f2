-- Every slot of each name's history is listed; missing ones are grouped into runs by their distance to their rank.
WITH stored AS (
  SELECT DISTINCT name, open_time_ms AS slot FROM (
    SELECT name, open_time_ms FROM candles UNION ALL SELECT name, open_time_ms FROM ({tick_rows}) r)
  WHERE open_time_ms % 180000 = 0),
backfill AS (
  SELECT DISTINCT name, open_time_ms AS slot FROM ({typed_klines}) t WHERE candle_limit = 498 AND reason IS NULL),
missing AS (
  SELECT name, slot FROM (SELECT name, unnest(generate_series(min(slot), max(slot), 180000)) AS slot FROM stored GROUP BY name) e
  ANTI JOIN stored USING (name, slot)),
runs AS (
  SELECT m.name, m.slot, b.slot IS NOT NULL AS recovered,
         m.slot - 180000 * row_number() OVER (PARTITION BY m.name ORDER BY m.slot) AS run
  FROM missing m LEFT JOIN backfill b ON b.name = m.name AND b.slot = m.slot)
SELECT name, min(slot) AS gap_start_ms, max(slot) AS gap_end_ms, count(*) AS n_missing,
       CAST(count(*) FILTER (WHERE recovered) AS BIGINT) AS n_recovered
FROM runs GROUP BY name, run
