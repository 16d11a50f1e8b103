-- One row per report of a real business day, converted at the rate in force. The parameter names a view of the rows
-- of rates_in_force.sql.
SELECT
  e.exposure_id,
  e.day_rk,
  e.amount,
  r.rate_dt,
  r.usd_rate,
  CAST(round(e.amount * r.usd_rate, 2) AS DECIMAL(24, 2)) AS usd_amount
FROM db.exposures e
LEFT JOIN IDENTIFIER(:rates) r ON e.currency = r.currency AND e.day_rk = r.day_rk
WHERE CASE WHEN e.day_rk RLIKE r'\A[0-9]{8}\z' THEN try_to_date(e.day_rk, 'yyyyMMdd') END IS NOT NULL
