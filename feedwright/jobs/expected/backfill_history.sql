SELECT
  day_rk,
  dep,
  'feed_' || dep || '_' || day_rk || '_back_feed_2311140443.txt.gz' AS data_filename,
  {{business_dt}}::VARCHAR AS business_date,
  {{line_count}} AS data_total_records,
  count(*) AS row_count,
  {{plain_bytes}} AS plain_bytes
FROM ({{exposure_records}})
WHERE regexp_full_match(dep, '[a-z]+') AND {{business_dt}} IS NOT NULL
GROUP BY day_rk, dep
