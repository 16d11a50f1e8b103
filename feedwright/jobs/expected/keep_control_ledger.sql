WITH controls AS (
  SELECT base, CASE
    WHEN lines[1] = 'data_filename|data_total_records|run_rk|aws_insert_ts|snap_dt|business_date|checksum'
      AND len(string_split(lines[2], '|')) = 7
    THEN string_split(lines[2], '|')
  END AS f
  FROM (SELECT base, string_split(decode(content), chr(10)) AS lines FROM ({{bundle_members}}) WHERE step = 2)
)
SELECT
  base,
  f IS NOT NULL AS well_formed,
  nullif(f[1], '') AS data_filename,
  try_cast(regexp_extract(f[2], '^-?[0-9]+$') AS BIGINT) AS data_total_records,
  nullif(f[3], '') AS run_rk,
  CASE WHEN len(f[4]) = 19 THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS aws_insert_ts,
  CASE WHEN len(f[5]) = 10 THEN try_strptime(f[5], '%Y-%m-%d')::DATE END AS snap_dt,
  CASE WHEN len(f[6]) = 10 THEN try_strptime(f[6], '%Y-%m-%d')::DATE END AS business_date,
  nullif(f[7], '') AS checksum
FROM controls
