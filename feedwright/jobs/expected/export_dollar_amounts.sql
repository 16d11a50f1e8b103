SELECT
  exposure_id, day_rk, amount, rate_dt, usd_rate,
  CAST(round(amount::DECIMAL(24, 2) * usd_rate, 2) AS DECIMAL(24, 2)) AS usd_amount
FROM (SELECT *, {{business_dt}} AS business_dt FROM exposures) e
ASOF LEFT JOIN (
  SELECT * FROM fx_rates
  WHERE usd_rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY currency, rate_dt ORDER BY published_ts DESC, usd_rate DESC) = 1
) r ON e.currency = r.currency AND business_dt >= rate_dt
WHERE business_dt IS NOT NULL
