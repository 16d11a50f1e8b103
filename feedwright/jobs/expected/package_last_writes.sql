WITH last_writes AS (
  SELECT
    folder,
    count(*) AS file_count,
    max(modified_ts) AS last_modified_ts,
    bool_and(content = '' OR ends_with(content, chr(10)) AND len(string_split(content, '"')) % 2 = 1) AS untorn,
    string_agg(content, '' ORDER BY file_name) AS body,
    {{exposure_header}} || chr(10) || body AS plain
  FROM (SELECT *, regexp_extract(file_name, '(.{36})-c[0-9]+\.csv$', 1) AS write_id FROM staged_files)
  WHERE write_id <> ''
  GROUP BY folder, write_id
  QUALIFY row_number() OVER (PARTITION BY folder ORDER BY max(modified_ts) DESC, write_id DESC) = 1
),
folders AS (
  SELECT folder, max(modified_ts) FILTER (file_name = '_SUCCESS') AS success_ts FROM staged_files GROUP BY folder
)
SELECT
  folder,
  CASE
    WHEN body IS NULL THEN 'no_files'
    WHEN NOT untorn THEN 'torn'
    WHEN success_ts IS NULL OR success_ts < last_modified_ts THEN 'unfinished'
    WHEN body = '' THEN 'empty'
    ELSE 'packaged'
  END AS status,
  coalesce(file_count, 0) AS file_count,
  if(status = 'packaged', len(string_split(plain, chr(10))) - 1, NULL) AS data_total_records,
  if(status = 'packaged', strlen(plain), NULL) AS plain_bytes,
  if(status = 'packaged', md5(plain), NULL) AS checksum
FROM folders LEFT JOIN last_writes USING (folder)
