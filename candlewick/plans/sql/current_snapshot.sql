-- The newest hour's perpetual contracts, one per name.
SELECT snapshot_ms, id, name, last, change_1h, change_24h, volume, oi FROM ({current_snapshot}) c
