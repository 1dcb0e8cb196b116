SELECT sensor_id, CAST(((CAST(floor(sec / 3600) AS BIGINT) % 24) + 24) % 24 AS INTEGER) AS hour_of_day, avg(temperature) AS t_avg,
       avg(humidity) AS h_avg, count(DISTINCT CAST(floor(sec / 86400) AS BIGINT)) AS n_days
FROM readings WHERE sensor_id IS NOT NULL AND sec IS NOT NULL
GROUP BY sensor_id, CAST(((CAST(floor(sec / 3600) AS BIGINT) % 24) + 24) % 24 AS INTEGER)
