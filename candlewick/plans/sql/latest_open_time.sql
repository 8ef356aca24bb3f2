-- Newest open time per name over usable candles.
SELECT name, max(open_time_ms) AS latest_open_ms FROM ({usable}) u GROUP BY name
