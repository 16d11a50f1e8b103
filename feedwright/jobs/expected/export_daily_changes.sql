WITH balances AS (
  SELECT exposure_id, {{business_dt}} AS day, amount FROM exposures
  QUALIFY row_number() OVER (PARTITION BY exposure_id, day_rk {{latest_first}}) = 1
)
SELECT
  strftime(day, '%Y%m%d') AS day_rk,
  exposure_id,
  CASE WHEN earlier.exposure_id IS NULL THEN 'I' WHEN later.exposure_id IS NULL THEN 'D' ELSE 'U' END AS change_kind,
  earlier.amount AS old_amount,
  later.amount AS new_amount
FROM (SELECT * REPLACE (day + 1 AS day) FROM balances) earlier FULL JOIN balances later USING (exposure_id, day)
WHERE day BETWEEN '2023-10-11' AND '2023-11-13' AND (change_kind <> 'U' OR old_amount IS DISTINCT FROM new_amount)
