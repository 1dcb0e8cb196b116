-- 60 s windows every 30 s: each timed reading lands in the windows starting
-- at its 30 s slot and the slot before.
SELECT topic, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end,
       avg(temperature) AS t_avg, avg(humidity) AS h_avg, count(*) AS n_readings
FROM (SELECT readings.*, (CAST(floor(sec / 30) AS BIGINT) - k) * 30 AS ws FROM readings, (VALUES (0), (1)) o(k)
      WHERE sec IS NOT NULL) slots
GROUP BY topic, ws
