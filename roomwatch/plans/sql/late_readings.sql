-- m: the greatest event second among readings that arrived earlier (broker
-- time, then topic, partition, offset); a window is late once it ended at
-- least 10 s before m.
SELECT topic, "partition", "offset", make_timestamp(sec * 1000000) AS event_time,
       make_timestamp(ws * 1000000) AS window_start, m - sec AS lateness_s
FROM (SELECT timed.*, (CAST(floor(sec / 30) AS BIGINT) - o.k) * 30 AS ws
      FROM (SELECT *, max(sec) OVER (ORDER BY broker_time, topic, "partition", "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
            FROM readings WHERE sec IS NOT NULL) timed, (VALUES (0), (1)) o(k)) pairs
WHERE m IS NOT NULL AND ws + 60 <= m - 10
