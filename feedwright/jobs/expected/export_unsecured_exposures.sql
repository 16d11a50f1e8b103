SELECT exposure_id, obligor_id, amount, nullif(regexp_replace(day_rk, {{outer_blanks}}), '') AS day_rk
FROM exposures
WHERE obligor_id IN (SELECT obligor_id FROM exposures WHERE defaulted)
  AND exposure_id NOT IN (SELECT exposure_id FROM collateral WHERE exposure_id IS NOT NULL)
