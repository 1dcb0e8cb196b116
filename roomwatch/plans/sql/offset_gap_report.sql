SELECT topic, "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end,
       next_offset - "offset" - 1 AS n_missing, t AS before_time, next_t AS after_time
FROM (SELECT topic, "partition", "offset", t,
             lead("offset") OVER w AS next_offset, lead(t) OVER w AS next_t
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
                   timezone('UTC', "timestamp") AS t
            FROM sensor_envelopes) d
      WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")) steps
WHERE next_offset > "offset" + 1
