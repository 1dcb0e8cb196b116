SELECT topic, CAST(broker_time AS DATE) AS day, count(*) AS n, avg(detected_at - incident_at) AS avg_latency_s,
       max(detected_at - incident_at) AS max_latency_s,
       count(*) FILTER (WHERE detected_at - incident_at > 600) AS n_over_10min
FROM threshold_records WHERE detected_at IS NOT NULL AND incident_at IS NOT NULL
GROUP BY topic, CAST(broker_time AS DATE)
