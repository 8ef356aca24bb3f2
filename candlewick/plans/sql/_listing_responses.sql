-- Listing responses that decode to an object with a symbols array.
SELECT response_id, fetched_ms, json_extract(j, '$.symbols[*]') AS els
FROM (SELECT response_id, fetched_ms, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
      FROM exchange_info)
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.symbols') = 'ARRAY'
