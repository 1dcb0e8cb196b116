-- Distinct open bands per measure, paired in (id, code, lo, hi) order where the open intervals meet.
SELECT a.measure, a.id AS id_a, a.code AS code_a, a.lo AS lo_a, a.hi AS hi_a,
       b.id AS id_b, b.code AS code_b, b.lo AS lo_b, b.hi AS hi_b,
       greatest(a.lo, b.lo) AS lo, least(a.hi, b.hi) AS hi
FROM bands a JOIN bands b
  ON a.measure = b.measure AND (a.id, a.code, a.lo, a.hi) < (b.id, b.code, b.lo, b.hi)
WHERE greatest(a.lo, b.lo) < least(a.hi, b.hi)
