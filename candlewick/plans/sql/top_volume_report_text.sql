-- Top-volume message at the newest HH:59:59.
WITH usable AS ({usable}),
times AS (SELECT ((max(close_time_ms) + 1000) // 3600000) * 3600000 - 1000 AS as_of_ms FROM usable)
SELECT * FROM ({top_volume_texts}) x
