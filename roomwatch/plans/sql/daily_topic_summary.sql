SELECT topic, CAST(broker_time AS DATE) AS day, count(*) AS n_records,
       count(*) FILTER (WHERE sec IS NOT NULL AND (temperature IS NOT NULL OR humidity IS NOT NULL)) AS n_readings,
       count(DISTINCT sensor_id) AS n_sensors,
       count(*) FILTER (WHERE temperature > 40) AS n_temperature_alerts,
       count(*) FILTER (WHERE humidity < 20 OR humidity > 80) AS n_humidity_alerts
FROM readings GROUP BY topic, CAST(broker_time AS DATE)
