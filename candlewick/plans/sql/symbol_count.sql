-- Symbols and USDT symbols per decodable listing response.
SELECT response_id, fetched_ms, CAST(len(els) AS BIGINT) AS n_symbols,
       CAST(len(list_filter(els, lambda e: coalesce(suffix(json_extract_string(e, '$.symbol'), 'USDT'), false))) AS BIGINT) AS n_usdt
FROM ({listing_responses}) r
