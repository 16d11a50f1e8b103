SELECT
  exposure_id,
  CAST(round(amount::DECIMAL(28, 2) * default_prob, 2) AS DECIMAL(18, 2)) AS expected_loss,
  CASE
    WHEN maturity_dt >= '2024-11-14' THEN 'long'
    WHEN maturity_dt >= '2023-11-14' THEN 'short'
    WHEN maturity_dt IS NOT NULL THEN 'matured'
    ELSE 'open'
  END AS tenor,
  note IS NOT NULL AS has_note
FROM exposures
WHERE product IN ('term_loan', 'revolver', 'mortgage') AND starts_with(day_rk, '202311')
  AND amount BETWEEN 1000 AND 5000000 AND defaulted IS NOT TRUE
