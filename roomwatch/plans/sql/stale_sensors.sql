SELECT sensor_id, make_timestamp(max(sec) * 1000000) AS last_event_time, max(broker_time) AS last_broker_time,
       max(broker_time) < (SELECT max(timezone('UTC', "timestamp")) FROM sensor_envelopes) - INTERVAL 1 HOUR AS stale
FROM readings WHERE sensor_id IS NOT NULL AND sec IS NOT NULL GROUP BY sensor_id
