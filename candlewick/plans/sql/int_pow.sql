-- Integer powers with each symbol's hourly candle count as exponent; NULL outside the 64-bit range.
SELECT name, hour_ms, n,
  CASE WHEN n < 63 THEN CAST(pow(2, n) AS BIGINT) END AS pow_2,
  CASE WHEN n <= 63 THEN CAST(pow(-2, n) AS BIGINT) END AS pow_minus_2,
  CASE WHEN n <= 18 THEN CAST(pow(10, n) AS BIGINT) END AS pow_10,
  CAST(0 AS BIGINT) AS pow_2_inverse
FROM (SELECT name, CAST(floor(open_time_ms / 3600000) AS BIGINT) * 3600000 AS hour_ms, count(*) AS n
      FROM candles WHERE open_time_ms IS NOT NULL GROUP BY ALL)
