SELECT 'key' AS kind, k AS value, count(DISTINCT sensor_id) AS n_distinct, count(*) AS n_records
FROM (SELECT CASE WHEN length("key") >= 2 AND starts_with("key", '"') AND ends_with("key", '"')
                  THEN substr("key", 2, length("key") - 2) ELSE "key" END AS k, sensor_id
      FROM readings WHERE "key" IS NOT NULL AND sensor_id IS NOT NULL) keyed
GROUP BY k HAVING count(DISTINCT sensor_id) >= 2
UNION ALL
SELECT 'sensor' AS kind, CAST(sensor_id AS VARCHAR) AS value, count(DISTINCT k) AS n_distinct, count(*) AS n_records
FROM (SELECT CASE WHEN length("key") >= 2 AND starts_with("key", '"') AND ends_with("key", '"')
                  THEN substr("key", 2, length("key") - 2) ELSE "key" END AS k, sensor_id
      FROM readings WHERE "key" IS NOT NULL AND sensor_id IS NOT NULL) keyed
GROUP BY sensor_id HAVING count(DISTINCT k) >= 2
