SELECT sensor_id, make_timestamp(min(sec) * 1000000) AS start_time, make_timestamp(max(sec) * 1000000) AS end_time,
       count(*) AS n_readings, max(temperature) AS max_temperature
FROM (SELECT *, sum(new_run) OVER (PARTITION BY sensor_id ORDER BY sec, broker_time, topic, "partition", "offset"
                                   ROWS UNBOUNDED PRECEDING) AS run
      FROM (SELECT *, CASE WHEN (lag(temperature) OVER w > 40) = (temperature > 40) THEN 0 ELSE 1 END AS new_run
            FROM readings WHERE sensor_id IS NOT NULL AND sec IS NOT NULL AND temperature IS NOT NULL
            WINDOW w AS (PARTITION BY sensor_id ORDER BY sec, broker_time, topic, "partition", "offset")) flagged
     ) runs
WHERE temperature > 40
GROUP BY sensor_id, run
