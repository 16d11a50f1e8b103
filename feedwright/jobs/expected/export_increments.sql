WITH runs AS (
  SELECT run_time, lag(run_time, 1, TIMESTAMP '-infinity') OVER (ORDER BY run_time) AS since
  FROM (VALUES
    (TIMESTAMP '2023-10-20 12:00:00'), (TIMESTAMP '2023-11-01 12:00:00'),
    (TIMESTAMP '2023-11-01 12:01:00'), (TIMESTAMP '2023-11-14 04:43:00')
  ) times(run_time)
)
SELECT
  strftime(run_time, '%y%m%d%H%M') AS run_rk,
  count(record) > 0 AS delivered,
  count(record) AS row_count,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount_sum,
  coalesce({{plain_bytes}}, 0) AS plain_bytes
FROM runs
LEFT JOIN ({{exposure_records}}) ON loaded_ts AT TIME ZONE 'UTC' > since AND loaded_ts AT TIME ZONE 'UTC' <= run_time
GROUP BY run_time
