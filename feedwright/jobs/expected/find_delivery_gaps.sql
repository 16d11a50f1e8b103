SELECT stem, previous + 1 AS first_missing_dt, day - 1 AS last_missing_dt, (day - previous - 1)::INTEGER AS day_count
FROM (
  SELECT stem, day, lag(day) OVER (PARTITION BY stem ORDER BY day) AS previous
  FROM (SELECT stem, try_strptime('20' || run_rk[:6], '%Y%m%d')::DATE AS day FROM ({{bundle_members}}) WHERE is_whole)
)
WHERE day - previous > 1
