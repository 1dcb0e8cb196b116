SELECT topic, "partition", "offset", "key", broker_time, sensor_id, make_timestamp(sec * 1000000) AS event_time,
       temperature, humidity
FROM readings
