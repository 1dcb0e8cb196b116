SELECT topic, CAST(rank AS INTEGER) AS rank, make_timestamp(ws * 1000000) AS window_start, t_avg, n_readings
FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY t_avg DESC, ws) AS rank
      FROM window_avgs WHERE t_avg IS NOT NULL) ranked
WHERE rank <= 20
