SELECT unnest(['feed_sales', 'feed_shipping']) AS stem, kind, record
FROM (
  SELECT 'header' AS kind, 'exposure_id|note|booked_ts|updated_ts' AS record
  UNION ALL
  SELECT 'ddl', line FROM ({{exposure_ddl}})
)
UNION ALL
SELECT 'feed_' || dep, 'data', concat(
  exposure_id, '|',
  CASE WHEN starts_with(field, '"') THEN '"' || replace(field[2:-2], '""', chr(0) || '"') || '"' ELSE field END, '|',
  strftime(booked_ts, '%Y-%m-%dT%H:%M:%S.%g'), '|',
  strftime(updated_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
)
FROM (SELECT *, substr({{record}}, 2) AS field FROM (SELECT *, '|' AS sep, ['', note] AS fields FROM exposures))
WHERE dep IN ('sales', 'shipping')
