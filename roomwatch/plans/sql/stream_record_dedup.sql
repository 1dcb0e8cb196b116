SELECT DISTINCT ON (topic, "partition", "offset") "key", "value", topic, "partition", "offset", "timestamp",
       "timestampType"
FROM sensor_envelopes
