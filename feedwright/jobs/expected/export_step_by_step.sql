SELECT
  'feed_intra_day_' || dep AS stem,
  stem || '_back_feed_2311140443.txt.gz' AS data_filename,
  {{line_count}} AS data_total_records,
  '2311140443' AS run_rk,
  '2023-11-14 04:43:00' AS aws_insert_ts,
  '2023-11-14' AS snap_dt,
  '2023-11-14' AS business_date,
  {{ordered_checksum}} AS checksum
FROM ({{exposure_records}})
WHERE {{is_intraday}}
GROUP BY dep
