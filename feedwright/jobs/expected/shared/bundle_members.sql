SELECT *, base[:-22] AS stem, base[-10:] AS run_rk, count(*) OVER (PARTITION BY base) = 4 AS is_whole
FROM (
  SELECT *, list_max(bases) AS base, list_position(bases, list_max(bases)) AS step
  FROM (
    SELECT *, [
      regexp_extract(file_name, '^(.+_back_feed_[0-9]{10})\.txt\.gz$', 1),
      regexp_extract(file_name, '^ctl_(.+_back_feed_[0-9]{10})\.txt$', 1),
      regexp_extract(file_name, '^ddl_(.+_back_feed_[0-9]{10})\.txt$', 1),
      regexp_extract(file_name, '^(.+_back_feed_[0-9]{10})\.ok$', 1)
    ] AS bases
    FROM bundle_files
  )
)
WHERE base <> ''
