WITH used AS (
  SELECT * FROM exposures WHERE regexp_full_match(dep, '[a-z]+') AND regexp_full_match(day_rk, '[0-9]{8}')
),
grid AS (
  SELECT *, unnest([1, 2, 3, 4, 5]) AS band
  FROM (SELECT dep, unnest((SELECT list(DISTINCT day_rk) FROM used)) AS day_rk FROM (SELECT DISTINCT dep FROM used))
),
banded AS (
  SELECT *, len(list_filter([0, 0.001, 0.01, 0.1, 1], lambda bound: default_prob >= bound)) AS band FROM used
)
SELECT
  dep, day_rk, band, count(exposure_id) AS row_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount_sum
FROM grid LEFT JOIN banded USING (dep, day_rk, band)
GROUP BY dep, day_rk, band
