WITH records AS (
  SELECT folder, unnest(regexp_extract_all(chr(10) || content, '\n((?:[^"\n]|"[^"]*"?)*)', 1)[:-2]) AS record
  FROM staged_files
  WHERE ends_with(file_name, '.csv')
),
split AS (
  SELECT folder, list_transform(
    regexp_extract_all('|' || record, '\|((?:[^"|]|"[^"]*")*)', 1),
    lambda v: nullif(CASE WHEN v LIKE '"%"' THEN replace(v[2:-2], '""', '"') ELSE v END, '')
  ) AS f
  FROM records
),
typed AS (
  SELECT
    f, folder, try_cast(f[1] AS BIGINT) AS exposure_id, try_cast(f[2] AS BIGINT) AS obligor_id, f[3] AS product,
    f[4] AS currency, try_cast(f[5] AS DECIMAL(18, 2)) AS amount, try_cast(f[6] AS DECIMAL(7, 6)) AS default_prob,
    try_cast(f[7] AS BOOLEAN) AS defaulted, try_cast(f[8] AS DATE) AS maturity_dt, f[9] AS note,
    try_cast(f[10] AS TIMESTAMP) AS booked_ts, try_cast(f[11] AS TIMESTAMP) AT TIME ZONE 'UTC' AS updated_ts,
    try_cast(f[12] AS TIMESTAMP) AT TIME ZONE 'UTC' AS loaded_ts, f[13] AS dep, f[14] AS day_rk
  FROM split
)
-- A record is good if writing its values gives its fields again.
SELECT * EXCLUDE (f) FROM typed WHERE f IS NOT DISTINCT FROM {{exposure_fields}}
