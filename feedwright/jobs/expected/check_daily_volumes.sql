WITH counts AS (
  SELECT dep, day_rk, count(exposure_id) AS row_count
  FROM (
    SELECT dep, strftime(DATE '2023-10-10' + unnest(range(35))::INTEGER, '%Y%m%d') AS day_rk
    FROM (SELECT DISTINCT dep FROM exposures WHERE regexp_full_match(dep, '[a-z]+'))
  )
  LEFT JOIN exposures USING (dep, day_rk)
  GROUP BY dep, day_rk
),
compared AS (
  SELECT *, list_sort([lag(row_count, 7) OVER w, lag(row_count, 14) OVER w, lag(row_count, 21) OVER w])[2]
    AS usual_count
  FROM counts
  WINDOW w AS (PARTITION BY dep ORDER BY day_rk)
)
SELECT *, CASE
  WHEN row_count = 0 THEN 'empty'
  WHEN 2 * row_count < usual_count THEN 'low'
  WHEN 2 * row_count > 3 * usual_count THEN 'high'
  ELSE 'normal'
END AS verdict
FROM compared
WHERE day_rk >= '20231031'
