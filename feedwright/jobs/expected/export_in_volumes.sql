SELECT
  CAST(volume AS INTEGER) AS volume,
  count(*) AS row_count,
  min(exposure_id) AS first_id,
  max(exposure_id) AS last_id,
  {{plain_bytes}} AS plain_bytes,
  {{ordered_checksum}} AS checksum
FROM (
  SELECT *, 1 + 16 * (row_number() OVER (ORDER BY exposure_id, record) - 1) // count(*) OVER () AS volume
  FROM ({{exposure_records}})
)
GROUP BY volume
