SELECT
  run_rk,
  day_rk,
  count(*) AS row_count,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount_sum,
  CAST(sum(strlen(record) + 1) AS BIGINT) AS record_bytes
FROM ({{exposure_records}})
JOIN (VALUES ('2311100443', '20231109'), ('2311140443', '99999999')) runs(run_rk, last_day) ON day_rk <= last_day
WHERE dep = 'sales' AND day_rk >= '20231101' AND regexp_full_match(day_rk, '[0-9]{8}')
GROUP BY run_rk, day_rk
