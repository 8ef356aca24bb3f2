-- The newest hour (that has a decodable futures response) and its stored rows.
SELECT * FROM ({hourly_snapshot}) h
WHERE snapshot_hour = (SELECT max(snapshot_ms // 3600000) * 3600000 FROM ({snapshot_elements_any}) x)
