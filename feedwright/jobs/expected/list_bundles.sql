SELECT
  stem,
  run_rk,
  bool_or(step = 1) AS has_data,
  bool_or(step = 2) AS has_control,
  bool_or(step = 3) AS has_ddl,
  bool_or(step = 4) AS has_marker,
  CASE
    WHEN NOT has_marker THEN 'unfinished'
    WHEN NOT is_whole THEN 'broken'
    WHEN max(modified_ts) FILTER (step = 4) < max(modified_ts) THEN 'early_marker'
    ELSE 'complete'
  END AS status,
  is_whole AND run_rk = max(run_rk) OVER (PARTITION BY stem, is_whole) AS is_latest
FROM ({{bundle_members}})
GROUP BY stem, run_rk, is_whole
