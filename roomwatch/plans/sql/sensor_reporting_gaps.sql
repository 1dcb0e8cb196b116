SELECT sensor_id, make_timestamp(prev_sec * 1000000) AS gap_start, make_timestamp(sec * 1000000) AS gap_end,
       sec - prev_sec AS gap_s
FROM (SELECT sensor_id, sec, lag(sec) OVER (PARTITION BY sensor_id ORDER BY sec) AS prev_sec
      FROM (SELECT DISTINCT sensor_id, sec FROM readings WHERE sensor_id IS NOT NULL AND sec IS NOT NULL) times
     ) steps
WHERE sec - prev_sec > 900
