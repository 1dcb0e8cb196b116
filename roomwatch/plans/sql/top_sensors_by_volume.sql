SELECT CAST(row_number() OVER (ORDER BY n_records DESC, sensor_id) AS INTEGER) AS rank, sensor_id, n_records,
       n_records / (SELECT count(*) FROM readings) AS share
FROM (SELECT sensor_id, count(*) AS n_records FROM readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id) c
ORDER BY n_records DESC, sensor_id LIMIT 10
