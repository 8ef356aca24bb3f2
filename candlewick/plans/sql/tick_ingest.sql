-- Candles the tick stream appends: one per new key, from the smallest response.
SELECT * FROM ({tick_rows}) r
