SELECT
  'feed_intra_day_' || dep AS stem,
  count(*) AS row_count,
  {{line_count}} AS data_total_records,
  {{plain_bytes}} AS plain_bytes,
  {{ordered_checksum}} AS checksum
FROM ({{exposure_records}})
WHERE {{is_intraday}}
GROUP BY dep
