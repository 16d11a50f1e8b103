SELECT
  day_rk,
  CAST(grouping(dep, currency) AS INTEGER) AS total_level,
  dep,
  currency,
  count(*) AS row_count,
  count(DISTINCT obligor_id) AS obligor_count,
  CAST(sum(amount) AS DECIMAL(28, 2)) AS amount_sum
FROM (
  SELECT obligor_id, amount, nullif(regexp_replace(COLUMNS('^(day_rk|dep|currency)$'), {{outer_blanks}}), '') AS "\1"
  FROM exposures
)
GROUP BY GROUPING SETS ((day_rk, dep, currency), (day_rk, dep), (day_rk, currency), (day_rk))
