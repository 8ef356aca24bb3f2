-- Ten current contracts with the highest last price.
SELECT CAST(row_number() OVER (ORDER BY last DESC, name) AS INTEGER) AS rank, name, last AS value
FROM ({current_snapshot}) c ORDER BY rank LIMIT 10
