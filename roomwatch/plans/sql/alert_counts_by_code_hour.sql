SELECT topic, make_timestamp(CAST(floor(ws / 3600) AS BIGINT) * 3600 * 1000000) AS hour, code,
       count(*) AS n_alerts, count(DISTINCT ws) AS n_windows
FROM window_matches GROUP BY topic, floor(ws / 3600), code
