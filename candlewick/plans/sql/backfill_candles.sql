-- Valid closed candles among the last 498 of each universe symbol's backfill response.
SELECT name, open_time_ms, open, high, low, close, volume, close_time_ms FROM ({typed_klines}) t
WHERE candle_limit = 498 AND reason IS NULL AND pos >= size - 1 - 498
  AND name IN (SELECT symbol FROM ({universe}) u)
