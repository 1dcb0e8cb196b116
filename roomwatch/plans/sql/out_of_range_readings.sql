SELECT topic, "partition", "offset", sensor_id, make_timestamp(sec * 1000000) AS event_time, temperature, humidity,
       coalesce(temperature NOT BETWEEN -40 AND 85, false) AS bad_temperature,
       coalesce(humidity NOT BETWEEN 0 AND 100, false) AS bad_humidity
FROM readings
WHERE coalesce(temperature NOT BETWEEN -40 AND 85, false) OR coalesce(humidity NOT BETWEEN 0 AND 100, false)
