SELECT *, row_number() OVER (ORDER BY day_rk, place) AS record_no
FROM (
  SELECT
    day_rk,
    CAST(row_number() OVER (PARTITION BY day_rk ORDER BY sum(amount) DESC, obligor_id) AS INTEGER) AS place,
    obligor_id,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS amount_sum
  FROM exposures
  WHERE regexp_full_match(day_rk, '[0-9]{8}') AND obligor_id IS NOT NULL AND amount IS NOT NULL
  GROUP BY day_rk, obligor_id
)
WHERE place <= 20
