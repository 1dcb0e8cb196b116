SELECT sensor_id, make_timestamp(CAST(floor(sec / 3600) AS BIGINT) * 3600 * 1000000) AS hour, count(*) AS n_readings,
       min(temperature) AS t_min, max(temperature) AS t_max, avg(temperature) AS t_avg,
       min(humidity) AS h_min, max(humidity) AS h_max, avg(humidity) AS h_avg
FROM readings WHERE sec IS NOT NULL AND sensor_id IS NOT NULL
GROUP BY sensor_id, floor(sec / 3600)
