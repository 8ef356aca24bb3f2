-- Kline elements except the last of each response.
SELECT response_id, symbol, pos, size, slots FROM ({kline_elements}) e WHERE pos < size - 1
