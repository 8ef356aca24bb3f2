-- Every stored snapshot row with its 1-based id within its response.
SELECT response_id, snapshot_ms, id, name, last, change_1h, change_24h, volume, oi FROM ({stored_snapshot_rows}) r
