-- Close time as a UTC timestamp truncated to the second.
SELECT id, close_time_ms, make_timestamp((close_time_ms // 1000) * 1000000) AS close_time FROM candles
