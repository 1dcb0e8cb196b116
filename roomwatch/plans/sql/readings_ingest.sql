SELECT topic, "partition", "offset", "key", broker_time, sensor_id, make_timestamp(sec * 1000000) AS event_time,
       temperature, humidity, CAST(make_timestamp(sec * 1000000) AS DATE) AS event_date
FROM readings WHERE sec IS NOT NULL AND (temperature IS NOT NULL OR humidity IS NOT NULL)
