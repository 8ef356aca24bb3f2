-- Trailing-day top ten at every HH:59:59 the usable candles cover, brute force.
WITH usable AS ({usable}),
times AS ({leaderboard_times})
SELECT * FROM ({leaderboard_at}) b
