-- Late (reading, window) pairs as in late_readings, against each window's sums.
SELECT l.topic, make_timestamp(l.ws * 1000000) AS window_start, count(*) AS n_dropped,
       any_value(a.ts) / any_value(a.tc) AS t_avg_all,
       CASE WHEN any_value(a.tc) - count(l.temperature) > 0
            THEN (any_value(a.ts) - coalesce(sum(l.temperature), 0)) / (any_value(a.tc) - count(l.temperature)) END
         AS t_avg_kept,
       any_value(a.hs) / any_value(a.hc) AS h_avg_all,
       CASE WHEN any_value(a.hc) - count(l.humidity) > 0
            THEN (any_value(a.hs) - coalesce(sum(l.humidity), 0)) / (any_value(a.hc) - count(l.humidity)) END
         AS h_avg_kept
FROM (SELECT timed.*, (CAST(floor(sec / 30) AS BIGINT) - o.k) * 30 AS ws
      FROM (SELECT *, max(sec) OVER (ORDER BY broker_time, topic, "partition", "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
            FROM readings WHERE sec IS NOT NULL) timed, (VALUES (0), (1)) o(k)) l
JOIN (SELECT topic, ws, sum(temperature) AS ts, count(temperature) AS tc, sum(humidity) AS hs,
             count(humidity) AS hc
      FROM (SELECT readings.*, (CAST(floor(sec / 30) AS BIGINT) - o.k) * 30 AS ws
            FROM readings, (VALUES (0), (1)) o(k) WHERE sec IS NOT NULL) s
      GROUP BY topic, ws) a ON a.topic = l.topic AND a.ws = l.ws
WHERE l.m IS NOT NULL AND l.ws + 60 <= l.m - 10
GROUP BY l.topic, l.ws
