-- Perpetual elements as stored snapshot rows, with the 1-based rank among a response's perpetual elements.
SELECT response_id, snapshot_ms, pos,
  CAST(row_number() OVER (PARTITION BY response_id ORDER BY pos) AS BIGINT) AS id,
  coalesce(name, '') AS name, coalesce(last, 0.0) AS last, coalesce(change1h, 0.0) AS change_1h,
  coalesce(change24h, 0.0) AS change_24h, coalesce(volumeUsd24h, 0.0) AS volume,
  coalesce(openInterestUsd, 0.0) AS oi
FROM ({snapshot_elements}) s
WHERE perpetual IS TRUE
