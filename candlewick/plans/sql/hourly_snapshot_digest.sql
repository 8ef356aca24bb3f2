-- Digest sections of every hour's snapshot: top ten by volume, top and bottom five by one-hour change.
WITH h AS ({hourly_snapshot})
SELECT snapshot_hour, section, CAST(rank AS INTEGER) AS rank, name, last, change_1h, change_24h, volume FROM (
  SELECT snapshot_hour, 1 AS section, row_number() OVER (PARTITION BY snapshot_hour ORDER BY volume DESC, name) AS rank, * EXCLUDE (snapshot_hour) FROM h
  UNION ALL
  SELECT snapshot_hour, 2 AS section, row_number() OVER (PARTITION BY snapshot_hour ORDER BY change_1h DESC, name) AS rank, * EXCLUDE (snapshot_hour) FROM h
  UNION ALL
  SELECT snapshot_hour, 3 AS section, row_number() OVER (PARTITION BY snapshot_hour ORDER BY change_1h ASC, name) AS rank, * EXCLUDE (snapshot_hour) FROM h)
WHERE (section = 1 AND rank <= 10) OR (section > 1 AND rank <= 5)
