-- Unusual-volume message at the newest tick.
WITH usable AS ({usable}),
times AS (SELECT max(close_time_ms) + 5001 AS as_of_ms FROM usable)
SELECT * FROM ({spike_texts}) x
