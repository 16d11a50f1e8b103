-- One row per unit, day and band of default probability, also where no report falls into it.
--
-- The reports are reduced to cells first. Each unit's list of cells is then padded with a zero for every day and
-- band, so no join multiplies rows. Both lists are as long as the calendar, whatever the size of the table.
WITH reports AS (
  SELECT
    dep,
    day_rk,
    amount,
    CASE
      WHEN default_prob >= 1 THEN 5
      WHEN default_prob >= 0.1 THEN 4
      WHEN default_prob >= 0.01 THEN 3
      WHEN default_prob >= 0.001 THEN 2
      WHEN default_prob >= 0 THEN 1
    END AS band
  FROM db.exposures
  WHERE dep RLIKE r'\A[a-z]+\z' AND day_rk RLIKE r'\A[0-9]{8}\z'
),
units AS (
  SELECT dep, collect_list(struct(day_rk, band, row_count, amount_sum)) AS cells
  FROM (SELECT dep, day_rk, band, count(*) AS row_count, sum(amount) AS amount_sum FROM reports GROUP BY ALL)
  GROUP BY dep
),
zeros AS (
  SELECT collect_list(struct(day_rk, band, 0L AS row_count, 0.00 AS amount_sum)) AS cells
  FROM (SELECT DISTINCT day_rk FROM reports)
  LATERAL VIEW explode(sequence(1, 5)) AS band
)
SELECT dep, day_rk, band, sum(row_count) AS row_count, CAST(sum(amount_sum) AS DECIMAL(28, 2)) AS amount_sum
FROM (SELECT dep, concat(cells, (SELECT cells FROM zeros)) AS padded FROM units)
LATERAL VIEW inline(padded) AS day_rk, band, row_count, amount_sum
WHERE band IS NOT NULL
GROUP BY dep, day_rk, band
