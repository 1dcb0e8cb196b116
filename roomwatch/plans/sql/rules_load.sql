SELECT *, coalesce(code IS NOT NULL AND ((temperature_min < temperature_max) IS TRUE
                                         OR (humidity_min < humidity_max) IS TRUE), false) AS usable
FROM typed_rules
