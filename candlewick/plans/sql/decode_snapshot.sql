-- Futures elements with the twelve fields.
SELECT response_id, snapshot_ms, pos, name, perpetual, last, "index", mark, change1h, change24h, changeBod,
       volumeUsd24h, volume, openInterest, openInterestUsd
FROM ({snapshot_elements}) s
