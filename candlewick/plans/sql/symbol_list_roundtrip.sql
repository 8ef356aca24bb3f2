-- The symbol list read back equals the universe.
SELECT symbol FROM ({universe}) u
