-- Listed symbols ending in USDT (case-sensitive).
SELECT response_id, pos, symbol FROM ({listing}) l WHERE symbol IS NOT NULL AND suffix(symbol, 'USDT')
