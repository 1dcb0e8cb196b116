SELECT out_topic, count(*) AS n_alerts, max(incident_seconds) AS last_incident
FROM (SELECT regexp_replace(topic, '_building_sensors$', '') || '_temperature_alert' AS out_topic, incident_seconds
      FROM readings WHERE temperature > 40
      UNION ALL
      SELECT regexp_replace(topic, '_building_sensors$', '') || '_humidity_alert' AS out_topic, incident_seconds
      FROM readings WHERE humidity < 20 OR humidity > 80) routed
GROUP BY out_topic
