SELECT sensor_id, make_timestamp(min(sec) * 1000000) AS session_start,
       make_timestamp((max(sec) + 300) * 1000000) AS session_end, count(*) AS n_readings, avg(temperature) AS t_avg
FROM (SELECT *, sum(new_session) OVER (PARTITION BY sensor_id ORDER BY sec, broker_time, topic, "partition", "offset"
                                       ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT *, CASE WHEN sec - lag(sec) OVER w <= 300 THEN 0 ELSE 1 END AS new_session
            FROM readings WHERE sensor_id IS NOT NULL AND sec IS NOT NULL
            WINDOW w AS (PARTITION BY sensor_id ORDER BY sec, broker_time, topic, "partition", "offset")) flagged
     ) sessions
GROUP BY sensor_id, session
