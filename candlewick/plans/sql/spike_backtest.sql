-- Spike alerts at every tick time (each distinct usable close + 5001 ms), brute force.
WITH usable AS ({usable}),
times AS (SELECT DISTINCT close_time_ms + 5001 AS as_of_ms FROM usable)
SELECT * FROM ({spikes_at}) s
