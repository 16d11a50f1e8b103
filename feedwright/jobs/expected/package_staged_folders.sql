SELECT
  folder,
  regexp_replace(string_split(folder, '/')[-1], '_[0-9]{8}$', '') AS stem,
  CASE WHEN file_count = 0 THEN 'no_files' WHEN body = '' THEN 'empty' ELSE 'packaged' END AS status,
  file_count,
  CASE WHEN body <> '' THEN stem || '_back_feed_2311140443.txt.gz' END AS data_filename,
  CASE WHEN body <> '' THEN len(string_split(plain, chr(10))) - 1 END AS data_total_records,
  CASE WHEN body <> '' THEN strlen(plain) END AS plain_bytes,
  CASE WHEN body <> '' THEN md5(plain) END AS checksum
FROM ({{merged_folders}})
