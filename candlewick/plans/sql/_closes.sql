-- One close per name and close time: the greatest finite one.
SELECT name, close_time_ms, max(close) AS close FROM usable
WHERE close IS NOT NULL AND isfinite(close) GROUP BY name, close_time_ms
