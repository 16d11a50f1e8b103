SELECT
  CASE WHEN regexp_full_match(country, '[A-Z]{2}') THEN country ELSE 'unassigned' END AS recipient,
  'feed_' || recipient || '_back_feed_2311140443.txt.gz' AS data_filename,
  {{line_count}} AS data_total_records,
  count(*) AS row_count,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount_sum,
  {{plain_bytes}} AS plain_bytes
FROM ({{exposure_records}}) LEFT JOIN obligors USING (obligor_id)
GROUP BY recipient
