-- Usable candles: times and a finite volume present.
SELECT * FROM candles
WHERE open_time_ms IS NOT NULL AND close_time_ms IS NOT NULL
  AND volume IS NOT NULL AND isfinite(volume)
