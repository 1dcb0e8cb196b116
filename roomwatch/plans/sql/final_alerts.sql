-- The last record of each (topic, window_start, code), with emission counts.
SELECT topic, window_start, code, window_end, t_avg, h_avg, message, n_emissions, first_broker_time
FROM (SELECT *, row_number() OVER (PARTITION BY topic, window_start, code
                                   ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS pick,
             count(*) OVER (PARTITION BY topic, window_start, code) AS n_emissions,
             min(broker_time) OVER (PARTITION BY topic, window_start, code) AS first_broker_time
      FROM window_alert_records WHERE window_start IS NOT NULL AND code IS NOT NULL) ranked
WHERE pick = 1
