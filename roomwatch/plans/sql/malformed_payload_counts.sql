-- Every reason that applies to a distinct record, counted per topic and broker day.
SELECT topic, day, reason, count(*) AS n_records
FROM (SELECT c.topic, CAST(c.broker_time AS DATE) AS day, x.reason
      FROM (SELECT d.topic, d.broker_time, d.cls, r.sec, r.sensor_id, r.temperature, r.humidity
            FROM (SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS broker_time,
                         CASE WHEN "value" IS NULL THEN 'null_value'
                              WHEN txt IS NULL OR NOT json_valid(txt) THEN 'not_json'
                              WHEN json_type(txt) <> 'OBJECT' THEN 'not_object' END AS cls
                  FROM (SELECT DISTINCT ON (topic, "partition", "offset") *, try(decode("value")) AS txt
                        FROM sensor_envelopes) e) d
            JOIN readings r USING (topic, "partition", "offset")) c,
           LATERAL (VALUES ('null_value', c.cls = 'null_value'), ('not_json', c.cls = 'not_json'),
                           ('not_object', c.cls = 'not_object'),
                           ('no_event_time', c.cls IS NULL AND c.sec IS NULL),
                           ('no_sensor_id', c.cls IS NULL AND c.sensor_id IS NULL),
                           ('temperature_null', c.cls IS NULL AND c.temperature IS NULL),
                           ('humidity_null', c.cls IS NULL AND c.humidity IS NULL),
                           ('future_time', c.sec * 1000000 - epoch_us(c.broker_time) > 300000000)) x(reason, hit)
      WHERE x.hit) reasons
GROUP BY topic, day, reason
