-- The reports of exposures without collateral whose obligor has defaulted on anything, on any day.
--
-- The reports of a dominant obligor or exposure are spread over many lanes by the task that reads them. The keys that
-- they are checked against are made distinct first, and the dominant ones among those are repeated in every lane.
WITH reports AS (
  SELECT exposure_id, obligor_id, amount, day_rk, pmod(spark_partition_id(), :lanes) AS lane
  FROM db.exposures
  WHERE obligor_id IS NOT NULL
),
defaulters AS (
  SELECT *, explode(sequence(0, if(array_contains(:dominant_obligor_id, obligor_id), :lanes - 1, 0))) AS lane
  FROM (SELECT DISTINCT obligor_id FROM db.exposures WHERE defaulted)
),
secured AS (
  SELECT *, explode(sequence(0, if(array_contains(:dominant_exposure_id, exposure_id), :lanes - 1, 0))) AS lane
  FROM (SELECT DISTINCT exposure_id FROM db.collateral)
)
SELECT e.exposure_id, e.obligor_id, e.amount, e.day_rk
FROM reports e
LEFT SEMI JOIN defaulters d
  ON d.obligor_id = e.obligor_id AND d.lane = if(array_contains(:dominant_obligor_id, e.obligor_id), e.lane, 0)
LEFT ANTI JOIN secured s
  ON s.exposure_id = e.exposure_id AND s.lane = if(array_contains(:dominant_exposure_id, e.exposure_id), e.lane, 0)
