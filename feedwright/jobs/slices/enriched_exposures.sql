-- One row per report, with its obligor if that is known and the number of assets pledged for the exposure.
--
-- The reports of a dominant obligor or exposure, and those without an obligor, are spread over many lanes by the task
-- that reads them. What a dominant key is joined to is repeated in every lane; all other rows meet in lane 0.
WITH reports AS (
  SELECT exposure_id, obligor_id, amount, day_rk, pmod(spark_partition_id(), :lanes) AS lane
  FROM db.exposures
),
borrowers AS (
  SELECT *, explode(sequence(0, if(array_contains(:dominant_obligor_id, obligor_id), :lanes - 1, 0))) AS lane
  FROM db.obligors
),
pledges AS (
  SELECT *, explode(sequence(0, if(array_contains(:dominant_exposure_id, exposure_id), :lanes - 1, 0))) AS lane
  FROM (SELECT exposure_id, count(*) AS pledge_count FROM db.collateral GROUP BY exposure_id)
)
SELECT
  e.exposure_id,
  e.obligor_id,
  e.amount,
  e.day_rk,
  o.obligor_name,
  o.rating,
  o.obligor_id IS NOT NULL AS obligor_known,
  coalesce(p.pledge_count, 0) AS pledge_count
FROM reports e
LEFT JOIN borrowers o
  ON o.obligor_id = e.obligor_id AND o.lane = if(NOT array_contains(:dominant_obligor_id, e.obligor_id), 0, e.lane)
LEFT JOIN pledges p
  ON p.exposure_id = e.exposure_id AND p.lane = if(NOT array_contains(:dominant_exposure_id, e.exposure_id), 0, e.lane)
