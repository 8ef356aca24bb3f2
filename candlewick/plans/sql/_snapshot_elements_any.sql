-- Decodable futures responses, even with an empty result array.
SELECT response_id, fetched_ms AS snapshot_ms
FROM (SELECT response_id, fetched_ms, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM futures_snapshots)
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.result') = 'ARRAY'
