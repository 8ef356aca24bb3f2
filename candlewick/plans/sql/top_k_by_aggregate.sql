-- Ten names with the largest total usable volume.
SELECT CAST(row_number() OVER (ORDER BY sum_volume DESC, name) AS INTEGER) AS rank, name, sum_volume
FROM (SELECT name, sum(volume) AS sum_volume FROM ({usable}) u GROUP BY name)
ORDER BY rank LIMIT 10
