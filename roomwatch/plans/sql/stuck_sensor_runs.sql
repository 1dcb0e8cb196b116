-- Runs of equal (temperature, humidity): a new run starts where either changes.
SELECT sensor_id, make_timestamp(min(sec) * 1000000) AS run_start, make_timestamp(max(sec) * 1000000) AS run_end,
       any_value(temperature) AS temperature, any_value(humidity) AS humidity, count(*) AS n_readings
FROM (SELECT *, sum(new_run) OVER (PARTITION BY sensor_id ORDER BY sec, broker_time, topic, "partition", "offset"
                                   ROWS UNBOUNDED PRECEDING) AS run
      FROM (SELECT *, CASE WHEN lag(temperature) OVER w = temperature AND lag(humidity) OVER w = humidity
                           THEN 0 ELSE 1 END AS new_run
            FROM readings
            WHERE sensor_id IS NOT NULL AND sec IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
            WINDOW w AS (PARTITION BY sensor_id ORDER BY sec, broker_time, topic, "partition", "offset")) flagged
     ) runs
GROUP BY sensor_id, run HAVING count(*) >= 10
