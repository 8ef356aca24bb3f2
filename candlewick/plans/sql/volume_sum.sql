-- Usable row count and total volume per name.
SELECT name, CAST(count(*) AS BIGINT) AS n, sum(volume) AS sum_volume FROM ({usable}) u GROUP BY name
