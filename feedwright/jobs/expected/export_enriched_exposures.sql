SELECT
  e.exposure_id,
  e.obligor_id,
  e.amount,
  nullif(regexp_replace(e.day_rk, {{outer_blanks}}), '') AS day_rk,
  nullif(regexp_replace(o.obligor_name, {{outer_blanks}}), '') AS obligor_name,
  nullif(regexp_replace(o.rating, {{outer_blanks}}), '') AS rating,
  o.obligor_id IS NOT NULL AS obligor_known,
  (SELECT count(*) FROM collateral c WHERE c.exposure_id = e.exposure_id) AS pledge_count
FROM exposures e LEFT JOIN obligors o ON e.obligor_id = o.obligor_id
