SELECT DISTINCT measure, id, code, lo, hi
FROM (SELECT 'temperature' AS measure, id, code, temperature_min AS lo, temperature_max AS hi FROM typed_rules
      UNION ALL
      SELECT 'humidity' AS measure, id, code, humidity_min AS lo, humidity_max AS hi FROM typed_rules) b
WHERE id IS NOT NULL AND code IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL AND lo < hi
