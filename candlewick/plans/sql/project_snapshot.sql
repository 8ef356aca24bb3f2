-- Perpetual elements as stored snapshot columns, absent numbers zero.
SELECT response_id, snapshot_ms, pos, name, last, change_1h, change_24h, volume, oi FROM ({stored_snapshot_rows}) r
