-- Decoded readings, one per distinct (topic, partition, offset).
-- sec is the whole event second; incident_seconds keeps the fraction.
SELECT topic, "partition", "offset", "key", broker_time,
       CASE WHEN t_id IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s_id AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(s_id AS INTEGER) END AS sensor_id,
       CASE WHEN floor(incident_seconds) BETWEEN -9223372036854 AND 9223372036854
            THEN CAST(floor(incident_seconds) AS BIGINT) END AS sec,
       CASE WHEN t_temp IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s_temp AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(s_temp AS INTEGER) END AS temperature,
       CASE WHEN t_hum IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s_hum AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(s_hum AS INTEGER) END AS humidity,
       incident_seconds
FROM (
  SELECT *,
         CASE WHEN t_ts IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(s_ts AS DOUBLE)
              WHEN t_ts = 'VARCHAR'
                   AND regexp_full_match(trim(s_ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                         '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(s_ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
         END AS incident_seconds
  FROM (
    SELECT topic, "partition", "offset", "key", broker_time,
           json_type(j, '$.id') AS t_id, json_extract_string(j, '$.id') AS s_id,
           json_type(j, '$.timestamp') AS t_ts, json_extract_string(j, '$.timestamp') AS s_ts,
           json_type(j, '$.temperature') AS t_temp, json_extract_string(j, '$.temperature') AS s_temp,
           json_type(j, '$.humidity') AS t_hum, json_extract_string(j, '$.humidity') AS s_hum
    FROM (
      SELECT topic, "partition", "offset", try(decode("key")) AS "key",
             timezone('UTC', "timestamp") AS broker_time,
             CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
      FROM (
        SELECT DISTINCT ON (topic, "partition", "offset") *, try(decode("value")) AS txt
        FROM sensor_envelopes
      ) records
    ) parsed
  ) fields
) timed
