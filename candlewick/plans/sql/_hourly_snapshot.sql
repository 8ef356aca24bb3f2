-- One stored row per (hour, name): the element from the latest (fetched_ms, response_id, pos).
SELECT snapshot_hour, snapshot_ms, id, name, last, change_1h, change_24h, volume, oi FROM (
  SELECT (snapshot_ms // 3600000) * 3600000 AS snapshot_hour, *,
         row_number() OVER (PARTITION BY (snapshot_ms // 3600000), name
                            ORDER BY snapshot_ms DESC, response_id DESC, pos DESC) AS pick
  FROM ({stored_snapshot_rows}) r)
WHERE pick = 1
