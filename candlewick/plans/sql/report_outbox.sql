-- Outbox after delivering both candle reports at every HH:59:59, one row per report and time.
WITH usable AS ({usable}),
times AS ({leaderboard_times})
SELECT 'volume_spikes' AS report, as_of_ms, true AS markdown, '``` ' || text || ' ```' AS text FROM ({spike_texts}) x
UNION ALL
SELECT 'top_volume_24h' AS report, as_of_ms, true AS markdown, '``` ' || text || ' ```' AS text FROM ({top_volume_texts}) y
