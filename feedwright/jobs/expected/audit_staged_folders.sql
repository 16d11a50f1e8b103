SELECT
  folder,
  count(*) FILTER (is_data) AS file_count,
  count(DISTINCT nullif(regexp_extract(file_name, '(.{36})-c[0-9]+\.csv$', 1), '')) AS write_count,
  bool_or(file_name = '_SUCCESS') AS has_success,
  count(text) FILTER (NOT ends_with(text, chr(10)) OR len(string_split(text, '"')) % 2 = 0) AS torn_count,
  count(text) - count(DISTINCT text) AS repeat_count,
  has_success AND write_count = 1 AND torn_count = 0 AS safe
FROM (
  SELECT *, ends_with(file_name, '.csv') AS is_data, CASE WHEN is_data THEN nullif(content, '') END AS text
  FROM staged_files
)
GROUP BY folder
