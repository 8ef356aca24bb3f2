-- Ten current contracts with the largest 24-hour USD volume.
SELECT CAST(row_number() OVER (ORDER BY volume DESC, name) AS INTEGER) AS rank, name, last, volume
FROM ({current_snapshot}) c ORDER BY rank LIMIT 10
