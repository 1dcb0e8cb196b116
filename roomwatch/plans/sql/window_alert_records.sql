-- Published window-alert messages decoded, one per distinct record.
SELECT topic, "partition", "offset", broker_time, "key",
       CASE WHEN regexp_matches(ws_text, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
            THEN timezone('UTC', TRY_CAST(ws_text AS TIMESTAMPTZ))
            ELSE timezone('UTC', TRY_CAST(ws_text || 'Z' AS TIMESTAMPTZ)) END AS window_start,
       CASE WHEN regexp_matches(we_text, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
            THEN timezone('UTC', TRY_CAST(we_text AS TIMESTAMPTZ))
            ELSE timezone('UTC', TRY_CAST(we_text || 'Z' AS TIMESTAMPTZ)) END AS window_end,
       CASE WHEN json_type(j, '$.t_avg') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(j, '$.t_avg') AS DOUBLE) END AS t_avg,
       CASE WHEN json_type(j, '$.h_avg') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(j, '$.h_avg') AS DOUBLE) END AS h_avg,
       CASE WHEN json_type(j, '$.code') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                 AND regexp_full_match(trim(json_extract_string(j, '$.code'),
                                            ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(j, '$.code'),
                               ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS code,
       json_extract_string(j, '$.message') AS message,
       CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.timestamp'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
            THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.timestamp') || 'Z' AS TIMESTAMPTZ)) END
         AS emitted_at
FROM (SELECT *, CASE WHEN json_type(j, '$.window.start') = 'VARCHAR' THEN json_extract_string(j, '$.window.start') END
                  AS ws_text,
                CASE WHEN json_type(j, '$.window.end') = 'VARCHAR' THEN json_extract_string(j, '$.window.end') END
                  AS we_text
      FROM (SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS broker_time,
                   try(decode("key")) AS "key",
                   CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
            FROM (SELECT DISTINCT ON (topic, "partition", "offset") *, try(decode("value")) AS txt
                  FROM alert_envelopes WHERE ends_with(topic, '_spark_streaming_out')) r) parsed) texts
