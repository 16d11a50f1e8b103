-- One row per November report of a loan of ordinary size that is not known to be in default. The tenor is counted
-- from the closing run: matured, due within a year, due later, or open-ended.
SELECT
  exposure_id,
  CAST(round(amount * default_prob, 2) AS DECIMAL(18, 2)) AS expected_loss,
  CASE
    WHEN maturity_dt IS NULL THEN 'open'
    WHEN maturity_dt < DATE '2023-11-14' THEN 'matured'
    WHEN maturity_dt < DATE '2024-11-14' THEN 'short'
    ELSE 'long'
  END AS tenor,
  note IS NOT NULL AS has_note
FROM db.exposures
WHERE product IN ('term_loan', 'revolver', 'mortgage')
  AND day_rk LIKE '202311%'
  AND amount BETWEEN 1000.00 AND 5000000.00
  AND (NOT defaulted OR defaulted IS NULL)
