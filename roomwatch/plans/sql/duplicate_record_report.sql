SELECT topic, "partition", "offset", count(*) AS copies
FROM sensor_envelopes GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
