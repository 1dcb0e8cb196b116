SELECT topic, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 300) * 1000000) AS window_end,
       avg(temperature) AS t_avg, avg(humidity) AS h_avg, count(*) AS n_readings
FROM (SELECT readings.*, CAST(floor(sec / 300) AS BIGINT) * 300 AS ws FROM readings WHERE sec IS NOT NULL) slots
GROUP BY topic, ws
