-- Report instant and the 150-minute and one-day cutoffs of every HH:59:59 the candles cover.
WITH usable AS ({usable}),
times AS ({leaderboard_times})
SELECT as_of_ms,
       make_timestamp((as_of_ms // 1000) * 1000000) AS as_of,
       make_timestamp((as_of_ms // 1000) * 1000000) - INTERVAL 150 MINUTE AS spike_cutoff,
       make_timestamp((as_of_ms // 1000) * 1000000) - INTERVAL 1 DAY AS day_cutoff
FROM times
