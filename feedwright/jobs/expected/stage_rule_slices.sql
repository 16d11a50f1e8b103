SELECT
  stem,
  exposure_id,
  amount,
  nullif(regexp_replace(e.dep, {{outer_blanks}}), '') AS dep,
  nullif(regexp_replace(e.day_rk, {{outer_blanks}}), '') AS day_rk
FROM exposures e JOIN slice_rules r ON {{rule_matches}}
