SELECT
  strftime(run_time, '%y%m%d%H%M') AS run_rk,
  'feed_intra_day_sales_back_feed_' || run_rk || '.txt.gz' AS data_filename,
  strftime(run_time, '%Y-%m-%d') AS business_date,
  {{line_count}} AS data_total_records,
  count(*) AS row_count,
  {{plain_bytes}} AS plain_bytes
FROM ({{exposure_records}})
JOIN (VALUES
  (TIMESTAMP '2023-11-10 10:00:00'), (TIMESTAMP '2023-11-10 15:00:00'),
  (TIMESTAMP '2023-11-10 23:59:59'), (TIMESTAMP '2023-11-14 04:43:00')
) runs(run_time) ON loaded_ts AT TIME ZONE 'UTC' <= run_time
WHERE day_rk = '20231110' AND dep = 'sales'
GROUP BY run_time
