-- Top-volume messages at every HH:59:59 the candles cover.
WITH usable AS ({usable}),
times AS ({leaderboard_times})
SELECT * FROM ({top_volume_texts}) x
