-- One row per exposure and day with the amount last reported, its change, and the peak of the last seven such rows.
--
-- An aggregate, not a window, picks each day's report. Repeats collapse before the shuffle, and the window below
-- holds at most one row per day for an exposure.
WITH balances AS (
  SELECT exposure_id, day_rk, max(struct(updated_ts, loaded_ts, amount)).amount AS amount
  FROM db.exposures
  WHERE day_rk RLIKE r'\A[0-9]{8}\z'
  GROUP BY exposure_id, day_rk
)
SELECT
  exposure_id,
  day_rk,
  amount,
  row_number() OVER history AS day_no,
  amount - lag(amount) OVER history AS amount_change,
  max(amount) OVER recent AS peak_amount
FROM balances
WINDOW
  history AS (PARTITION BY exposure_id ORDER BY day_rk),
  recent AS (PARTITION BY exposure_id ORDER BY day_rk ROWS 6 PRECEDING)
