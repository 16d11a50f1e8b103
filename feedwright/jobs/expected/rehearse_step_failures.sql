WITH slices AS (
  SELECT
    dep,
    count(exposure_id) AS records,
    CASE WHEN dep = 'analytics' OR records = 0 THEN 2 WHEN dep IN ('de', 'ds') THEN 3 ELSE 4 END AS failing_step,
    CASE
      WHEN dep = 'analytics' THEN 'no_input'
      WHEN records = 0 THEN 'empty'
      WHEN dep = 'de' THEN 'no_input'
      ELSE 'upload_failed'
    END AS failure
  FROM (VALUES
    ('20231110', 'sales'), ('20231111', 'analytics'), ('20231112', 'de'), ('20231113', 'ds'), ('20231113', 'shipping')
  ) wanted(day_rk, dep)
  LEFT JOIN exposures USING (day_rk, dep)
  GROUP BY dep
)
SELECT
  'feed_intra_day_' || dep AS stem,
  step,
  CASE WHEN place < failing_step THEN 'ok' WHEN place = failing_step THEN failure ELSE 'skipped' END AS outcome,
  CASE WHEN place < failing_step THEN 0 WHEN place = failing_step THEN 1 END AS exit_code,
  if(place < failing_step, records, NULL) AS row_count
FROM slices, (VALUES (1, 'extract'), (2, 'package'), (3, 'publish')) steps(place, step)
