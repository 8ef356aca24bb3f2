-- Stored candles plus every valid closed candle of the tick responses.
SELECT name, open_time_ms, open, high, low, close, volume, close_time_ms FROM candles
UNION ALL
SELECT name, open_time_ms, open, high, low, close, volume, close_time_ms FROM ({typed_klines}) t
WHERE candle_limit = 1 AND reason IS NULL
