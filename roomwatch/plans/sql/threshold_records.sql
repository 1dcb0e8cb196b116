-- Published per-reading alerts decoded, one per distinct record.
SELECT topic, "partition", "offset", broker_time, measure, "key",
       CASE WHEN json_type(j, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS DOUBLE)
            WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                 AND regexp_full_match(trim(json_extract_string(j, '$.timestamp'),
                                            ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(json_extract_string(j, '$.timestamp'),
                                 ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS detected_at,
       CASE WHEN json_type(j, '$.incident_timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.incident_timestamp') AS DOUBLE)
            WHEN json_type(j, '$.incident_timestamp') = 'VARCHAR'
                 AND regexp_full_match(trim(json_extract_string(j, '$.incident_timestamp'),
                                            ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(json_extract_string(j, '$.incident_timestamp'),
                                 ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS incident_at,
       CASE WHEN json_type(j, '$.' || measure) IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(json_extract_string(j, '$.' || measure) AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(j, '$.' || measure) AS INTEGER) END AS value
FROM (SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS broker_time,
             CASE WHEN ends_with(topic, '_temperature_alert') THEN 'temperature' ELSE 'humidity' END AS measure,
             CASE WHEN length(k) >= 2 AND starts_with(k, '"') AND ends_with(k, '"')
                  THEN substr(k, 2, length(k) - 2) ELSE k END AS "key",
             CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") *, try(decode("value")) AS txt,
                   try(decode("key")) AS k
            FROM alert_envelopes
            WHERE ends_with(topic, '_temperature_alert') OR ends_with(topic, '_humidity_alert')) r) parsed
