-- Candle volumes in millions and current-snapshot changes in percent.
SELECT 'candle' AS kind, id AS ref, name, volume / 1000000 AS value FROM candles
UNION ALL
SELECT 'change_1h' AS kind, CAST(NULL AS BIGINT) AS ref, name, change_1h * 100 AS value FROM ({current_snapshot}) c
UNION ALL
SELECT 'change_24h' AS kind, CAST(NULL AS BIGINT) AS ref, name, change_24h * 100 AS value FROM ({current_snapshot}) c
