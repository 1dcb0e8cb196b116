-- The rule file typed: trimmed text, integer id and code, decimal bounds.
SELECT CASE WHEN regexp_full_match(t_id, '[+-]?[0-9]+') THEN TRY_CAST(t_id AS INTEGER) END AS id,
       CASE WHEN regexp_full_match(t_hmin, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(t_hmin AS DOUBLE) END AS humidity_min,
       CASE WHEN regexp_full_match(t_hmax, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(t_hmax AS DOUBLE) END AS humidity_max,
       CASE WHEN regexp_full_match(t_tmin, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(t_tmin AS DOUBLE) END AS temperature_min,
       CASE WHEN regexp_full_match(t_tmax, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(t_tmax AS DOUBLE) END AS temperature_max,
       CASE WHEN regexp_full_match(t_code, '[+-]?[0-9]+') THEN TRY_CAST(t_code AS INTEGER) END AS code,
       t_msg AS message
FROM (
  SELECT trim(id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_id,
         trim(humidity_min, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_hmin,
         trim(humidity_max, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_hmax,
         trim(temperature_min, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_tmin,
         trim(temperature_max, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_tmax,
         trim(code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_code,
         trim(message, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_msg
  FROM alert_rules
) trimmed
