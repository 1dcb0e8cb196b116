SELECT topic, "key", incident_at, measure, value
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "key", incident_at
                                   ORDER BY broker_time, "partition", "offset") AS pick
      FROM threshold_records WHERE incident_at IS NOT NULL) ranked
WHERE pick = 1
