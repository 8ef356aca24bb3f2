-- Perpetual futures elements, fields as decoded.
SELECT response_id, snapshot_ms, pos, name, last, change1h, change24h, volumeUsd24h, openInterestUsd
FROM ({snapshot_elements}) s WHERE perpetual IS TRUE
