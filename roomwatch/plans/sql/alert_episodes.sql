-- Distinct alerting windows per topic and code; a step other than 30 s starts an episode.
SELECT topic, code, make_timestamp(min(ws) * 1000000) AS episode_start,
       make_timestamp((max(ws) + 60) * 1000000) AS episode_end, count(*) AS n_windows,
       max(t_avg) AS peak_t_avg, max(h_avg) AS peak_h_avg
FROM (SELECT *, sum(new_episode) OVER (PARTITION BY topic, code ORDER BY ws ROWS UNBOUNDED PRECEDING) AS episode
      FROM (SELECT *, CASE WHEN ws - lag(ws) OVER (PARTITION BY topic, code ORDER BY ws) = 30 THEN 0 ELSE 1 END
                      AS new_episode
            FROM (SELECT DISTINCT topic, code, ws, t_avg, h_avg FROM window_matches WHERE code IS NOT NULL) d) f
     ) e
GROUP BY topic, code, episode
