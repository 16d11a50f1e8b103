-- The pairs of exposure and amount reported in October or November, listed in four sections.
--
-- The sections are November UNION, INTERSECT, EXCEPT and EXCEPT ALL October. All four follow from how often a pair
-- occurs in each month, which takes one scan where the set operators would take eight.
WITH pairs AS (
  SELECT exposure_id, amount, count_if(day_rk >= '20231101') AS november, count_if(day_rk <= '20231031') AS october
  FROM db.exposures
  WHERE day_rk BETWEEN '20231101' AND '20231130' OR day_rk BETWEEN '20231001' AND '20231031'
  GROUP BY exposure_id, amount
),
entries AS (
  SELECT section, exposure_id, amount, copies
  FROM pairs
  LATERAL VIEW stack(
    4,
    'either', 1L,
    'both', bigint(november > 0 AND october > 0),
    'new', bigint(october = 0),
    'surplus', november - october
  ) AS section, copies
  WHERE copies > 0
),
-- A pair with a huge surplus is cut into lots, which are shared among tasks before they are written out.
lots AS (
  SELECT * FROM entries WHERE copies <= 10000
  UNION ALL
  SELECT /*+ REPARTITION(1000) */ section, exposure_id, amount, least(copies - done, 10000)
  FROM entries
  LATERAL VIEW explode(sequence(0, copies - 1, 10000)) AS done
  WHERE copies > 10000
)
SELECT section, exposure_id, amount
FROM lots
LATERAL VIEW explode(sequence(1, copies)) AS copy_no
