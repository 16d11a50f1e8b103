-- The twenty obligors with the greatest sum of amounts on each day, in the order in which they are delivered.
--
-- Spark applies the limit on the rank in each task before the shuffle, so a day's obligors never meet in one task.
WITH ranked AS (
  SELECT
    day_rk,
    row_number() OVER (PARTITION BY day_rk ORDER BY sum(amount) DESC, obligor_id) AS place,
    obligor_id,
    sum(amount) AS amount_sum
  FROM db.exposures
  WHERE day_rk RLIKE r'\A[0-9]{8}\z' AND obligor_id IS NOT NULL AND amount IS NOT NULL
  GROUP BY day_rk, obligor_id
)
SELECT * FROM ranked WHERE place <= 20 ORDER BY day_rk, place
