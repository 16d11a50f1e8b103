SELECT
  'feed_' || dep AS stem,
  count(*) AS row_count,
  {{line_count}} AS data_total_records,
  {{plain_bytes}} AS plain_bytes,
  {{ordered_checksum}} AS checksum
FROM ({{exposure_records}})
WHERE regexp_full_match(dep, '[a-z]+')
GROUP BY dep
