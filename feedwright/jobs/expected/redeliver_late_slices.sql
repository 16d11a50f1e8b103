SELECT
  day_rk,
  dep,
  count(*) FILTER (NOT late) AS on_time_count,
  count(*) FILTER (late) AS late_count,
  CAST(coalesce(sum(amount) FILTER (late), 0) AS DECIMAL(28, 2)) AS late_amount,
  {{plain_bytes}} AS plain_bytes
FROM (
  SELECT *, loaded_ts AT TIME ZONE 'UTC' > {{business_dt}} + INTERVAL '1 day 04:43:00' AS late
  FROM ({{exposure_records}})
)
WHERE regexp_full_match(dep, '[a-z]+')
GROUP BY day_rk, dep
HAVING bool_or(late)
