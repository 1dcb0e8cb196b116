SELECT sensor_id, make_timestamp(sec * 1000000) AS event_time, temperature,
       make_timestamp(prev_sec * 1000000) AS prev_time, prev_temperature,
       temperature - prev_temperature AS delta,
       CASE WHEN sec <> prev_sec
            THEN (temperature - prev_temperature) / ((sec - prev_sec) * 1000000 / 1000000.0 / 60.0) END AS per_minute
FROM (SELECT *, lag(sec) OVER w AS prev_sec, lag(temperature) OVER w AS prev_temperature
      FROM readings WHERE sensor_id IS NOT NULL AND sec IS NOT NULL AND temperature IS NOT NULL
      WINDOW w AS (PARTITION BY sensor_id ORDER BY sec, broker_time, topic, "partition", "offset")) steps
WHERE prev_temperature IS NOT NULL AND abs(temperature - prev_temperature) > 5
