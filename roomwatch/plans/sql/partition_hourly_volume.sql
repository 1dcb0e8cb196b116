SELECT topic, "partition", date_trunc('hour', t) AS hour, count(*) AS n_records,
       coalesce(sum(octet_length("value")), 0) AS bytes, min("offset") AS min_offset, max("offset") AS max_offset
FROM (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "value",
             timezone('UTC', "timestamp") AS t
      FROM sensor_envelopes) d
GROUP BY topic, "partition", date_trunc('hour', t)
