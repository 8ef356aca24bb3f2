-- Kline elements as positional text arrays.
SELECT response_id, symbol, pos, size, slots FROM ({kline_elements}) e
