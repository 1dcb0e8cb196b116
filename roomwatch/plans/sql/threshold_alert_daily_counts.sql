SELECT "key", CAST(make_timestamp(sec * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE temperature > 40) AS n_temperature,
       count(*) FILTER (WHERE humidity < 20 OR humidity > 80) AS n_humidity
FROM readings
WHERE sec IS NOT NULL AND (temperature > 40 OR humidity < 20 OR humidity > 80)
GROUP BY "key", CAST(make_timestamp(sec * 1000000) AS DATE)
