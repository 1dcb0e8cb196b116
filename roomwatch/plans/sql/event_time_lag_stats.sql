SELECT topic, CAST(broker_time AS DATE) AS day, count(*) AS n, min(lag_s) AS min_lag_s, max(lag_s) AS max_lag_s,
       avg(lag_s) AS avg_lag_s, count(*) FILTER (WHERE lag_s > 60) AS n_late_60s
FROM (SELECT topic, broker_time, (epoch_us(broker_time) - sec * 1000000) / 1000000.0 AS lag_s
      FROM readings WHERE sec IS NOT NULL) lags
GROUP BY topic, CAST(broker_time AS DATE)
