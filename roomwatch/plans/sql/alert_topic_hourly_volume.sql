SELECT topic, hour, sum(copies) AS n_rows, count(*) AS n_records, count(*) FILTER (WHERE null_key) AS n_null_key
FROM (SELECT topic, "partition", "offset", date_trunc('hour', timezone('UTC', "timestamp")) AS hour,
             count(*) AS copies, bool_or("key" IS NULL) AS null_key
      FROM alert_envelopes GROUP BY topic, "partition", "offset", date_trunc('hour', timezone('UTC', "timestamp"))) r
GROUP BY topic, hour
