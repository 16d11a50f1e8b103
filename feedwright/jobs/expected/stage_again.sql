SELECT
  'feed_' || dep AS stem,
  count(*) FILTER (amount > 10000 AND dep <> 'ds') AS row_count,
  CAST(coalesce(sum(strlen(record) + 1) FILTER (amount > 10000 AND dep <> 'ds'), 0) AS BIGINT) AS plain_bytes
FROM ({{exposure_records}})
WHERE regexp_full_match(dep, '[a-z]+')
GROUP BY dep
