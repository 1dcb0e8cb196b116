-- Per-topic 60 s windows sliding every 30 s (ws in epoch seconds).
SELECT topic, ws, avg(temperature) AS t_avg, avg(humidity) AS h_avg, count(*) AS n_readings
FROM (SELECT readings.*, (CAST(floor(sec / 30) AS BIGINT) - o.k) * 30 AS ws FROM readings, (VALUES (0), (1)) o(k)
      WHERE sec IS NOT NULL) slots
GROUP BY topic, ws
