-- One row per window, rule row and band the window's average lies strictly inside.
SELECT w.topic, w.ws, w.t_avg, w.h_avg, w.n_readings, r.rule_row, r.code, r.message, 'temperature' AS measure
FROM window_avgs w JOIN numbered_rules r
  ON r.temperature_min < r.temperature_max AND w.t_avg > r.temperature_min AND w.t_avg < r.temperature_max
UNION ALL
SELECT w.topic, w.ws, w.t_avg, w.h_avg, w.n_readings, r.rule_row, r.code, r.message, 'humidity' AS measure
FROM window_avgs w JOIN numbered_rules r
  ON r.humidity_min < r.humidity_max AND w.h_avg > r.humidity_min AND w.h_avg < r.humidity_max
