SELECT coalesce(r.site, p.site) AS site, coalesce(r.window_start, p.window_start) AS window_start,
       coalesce(r.code, p.code) AS code,
       CASE WHEN r.site IS NOT NULL AND p.site IS NOT NULL THEN 'both'
            WHEN r.site IS NOT NULL THEN 'missing' ELSE 'unexpected' END AS status,
       r.t_avg AS t_avg_recomputed, p.t_avg AS t_avg_published
FROM (SELECT DISTINCT regexp_replace(topic, '_building_sensors$', '') AS site,
             make_timestamp(ws * 1000000) AS window_start, code, t_avg
      FROM window_matches WHERE code IS NOT NULL) r
FULL OUTER JOIN (SELECT regexp_replace(topic, '_spark_streaming_out$', '') AS site, window_start, code, t_avg
                 FROM final_alerts) p
  ON r.site = p.site AND r.window_start = p.window_start AND r.code = p.code
