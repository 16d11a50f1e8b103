SELECT
  date_trunc('hour', updated_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
  dep,
  count(*) AS row_count,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount_sum,
  count(*) FILTER (loaded_ts > updated_ts + INTERVAL 6 HOUR) AS late_count
FROM exposures
WHERE updated_ts IS NOT NULL
GROUP BY ALL
