-- For each currency and real business day that a report has, the latest rate of that day or before, as last restated.
--
-- Rates and days are merged into one timeline per currency, along which the last rate is carried. So the result has no
-- more rows than currencies times business days, however far apart the dates of the rates lie.
WITH timeline AS (
  SELECT currency, rate_dt AS dt, NULL AS day_rk, max(struct(rate_dt, published_ts, usd_rate)) AS rate
  FROM db.fx_rates
  WHERE usd_rate IS NOT NULL
  GROUP BY currency, rate_dt
  UNION ALL
  SELECT currency, try_to_date(day_rk, 'yyyyMMdd'), day_rk, NULL
  FROM db.exposures
  WHERE day_rk RLIKE r'\A[0-9]{8}\z'
  GROUP BY currency, day_rk
),
carried AS (
  SELECT currency, day_rk, max(rate) OVER (PARTITION BY currency ORDER BY dt) AS rate
  FROM timeline
)
SELECT currency, day_rk, rate.rate_dt, rate.usd_rate
FROM carried
WHERE day_rk IS NOT NULL AND rate IS NOT NULL
