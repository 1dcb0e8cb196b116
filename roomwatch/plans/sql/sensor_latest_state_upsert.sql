SELECT sensor_id, make_timestamp(sec * 1000000) AS event_time, temperature, humidity, topic, "partition", "offset",
       n_readings
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id
                                   ORDER BY sec DESC, broker_time DESC, topic DESC, "partition" DESC, "offset" DESC)
                  AS pick,
             count(*) OVER (PARTITION BY sensor_id) AS n_readings
      FROM readings
      WHERE sensor_id IS NOT NULL AND sec IS NOT NULL AND (temperature IS NOT NULL OR humidity IS NOT NULL)) ranked
WHERE pick = 1
