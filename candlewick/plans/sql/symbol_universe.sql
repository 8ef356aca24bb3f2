-- The current USDT symbol universe.
SELECT symbol FROM ({universe}) u
