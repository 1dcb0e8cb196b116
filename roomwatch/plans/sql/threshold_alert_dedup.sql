SELECT topic, "key", incident_at, measure, value, first_detected_at, n_records, replayed
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "key", incident_at
                                   ORDER BY broker_time, "partition", "offset") AS pick,
             min(detected_at) OVER g AS first_detected_at, count(*) OVER g AS n_records,
             coalesce(max(detected_at) OVER g - min(detected_at) OVER g > 60, false) AS replayed
      FROM threshold_records WHERE incident_at IS NOT NULL
      WINDOW g AS (PARTITION BY topic, "key", incident_at)) ranked
WHERE pick = 1
