SELECT
  folder,
  count(*) FILTER (ends_with(file_name, '.csv')) AS file_count,
  string_agg(content, '' ORDER BY file_name) FILTER (ends_with(file_name, '.csv')) AS body,
  {{exposure_header}} || chr(10) || body AS plain
FROM staged_files
GROUP BY folder
