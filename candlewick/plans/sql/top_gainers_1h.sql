-- Five largest one-hour changes of the current snapshot.
SELECT CAST(row_number() OVER (ORDER BY change_1h DESC, name) AS INTEGER) AS rank, name, last, change_1h, change_24h
FROM ({current_snapshot}) c ORDER BY rank LIMIT 5
