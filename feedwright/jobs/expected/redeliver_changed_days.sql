SELECT
  'feed_day_' || day_rk AS stem,
  nullif(count(*) FILTER (loaded_ts <= TIMESTAMPTZ '2023-11-13 04:43:00+00'), 0) AS previous_row_count,
  count(*) AS row_count,
  {{line_count}} AS data_total_records,
  {{plain_bytes}} AS plain_bytes
FROM ({{exposure_records}})
WHERE {{business_dt}} IS NOT NULL AND loaded_ts <= TIMESTAMPTZ '2023-11-14 04:43:00+00'
GROUP BY day_rk
HAVING row_count IS DISTINCT FROM previous_row_count
