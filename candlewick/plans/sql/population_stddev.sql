-- Population standard deviation of usable volumes per name.
SELECT name, CAST(count(*) AS BIGINT) AS n, stddev_pop(volume) AS stddev_vol FROM ({usable}) u GROUP BY name
