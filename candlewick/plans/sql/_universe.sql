-- USDT symbols listed on the UTC day of the newest decodable listing.
SELECT DISTINCT symbol FROM ({listing}) l
WHERE symbol IS NOT NULL AND suffix(symbol, 'USDT')
  AND fetched_ms // 86400000 = (SELECT max(fetched_ms) // 86400000 FROM ({listing_responses}) x)
