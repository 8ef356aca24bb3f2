-- Listed symbols per decodable listing response.
SELECT response_id, fetched_ms, pos, symbol FROM ({listing}) l
