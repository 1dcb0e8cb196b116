-- Each reading with up to four readings before it, per sensor in reading order.
SELECT topic, "partition", "offset", sensor_id, make_timestamp(sec * 1000000) AS event_time, temperature,
       avg(temperature) OVER w AS t_avg5, CAST(count(*) OVER w AS INTEGER) AS n_used
FROM readings
WHERE sensor_id IS NOT NULL AND sec IS NOT NULL AND temperature IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY sec, broker_time, topic, "partition", "offset"
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
