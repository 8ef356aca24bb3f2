-- Fenced unusual-volume messages at every HH:59:59 the candles cover.
WITH usable AS ({usable}),
times AS ({leaderboard_times})
SELECT as_of_ms, true AS markdown, '``` ' || text || ' ```' AS text FROM ({spike_texts}) x
