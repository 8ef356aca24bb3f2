-- Closed kline elements that cannot be stored, with the first failing reason.
SELECT response_id, pos, name AS symbol, reason FROM ({typed_klines}) t WHERE reason IS NOT NULL
