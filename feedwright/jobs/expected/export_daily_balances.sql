SELECT
  exposure_id,
  day_rk,
  amount,
  CAST(row_number() OVER history AS INTEGER) AS day_no,
  CAST(amount::DECIMAL(19, 2) - lag(amount) OVER history AS DECIMAL(19, 2)) AS amount_change,
  max(amount) OVER (history ROWS 6 PRECEDING) AS peak_amount
FROM (
  SELECT * FROM exposures
  WHERE regexp_full_match(day_rk, '[0-9]{8}')
  QUALIFY row_number() OVER (PARTITION BY exposure_id, day_rk {{latest_first}}) = 1
)
WINDOW history AS (PARTITION BY exposure_id ORDER BY day_rk)
