SELECT topic, k AS "key", make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 60) * 1000000) AS window_end,
       avg(temperature) AS t_avg, avg(humidity) AS h_avg, count(*) AS n_readings
FROM (SELECT readings.*, (CAST(floor(sec / 30) AS BIGINT) - o.k) * 30 AS ws,
             CASE WHEN length("key") >= 2 AND starts_with("key", '"') AND ends_with("key", '"')
                  THEN substr("key", 2, length("key") - 2) ELSE "key" END AS k
      FROM readings, (VALUES (0), (1)) o(k)
      WHERE sec IS NOT NULL AND "key" IS NOT NULL) slots
GROUP BY topic, k, ws
