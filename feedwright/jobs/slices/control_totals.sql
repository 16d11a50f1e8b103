-- Each day's totals at four levels: 0 by unit and currency, 1 by unit, 2 by currency and 3 overall.
--
-- Codes are trimmed as the feed will trim them, or groups that look alike in the file would stay apart.
WITH tidied AS (
  SELECT
    nullif(regexp_replace(day_rk, r'\A[\x00-\x20]+|[\x00-\x20]+\z', ''), '') AS day_rk,
    nullif(regexp_replace(dep, r'\A[\x00-\x20]+|[\x00-\x20]+\z', ''), '') AS dep,
    nullif(regexp_replace(currency, r'\A[\x00-\x20]+|[\x00-\x20]+\z', ''), '') AS currency,
    obligor_id,
    amount
  FROM db.exposures
)
SELECT
  day_rk,
  2 * grouping(dep) + grouping(currency) AS total_level,
  dep,
  currency,
  count(*) AS row_count,
  count(DISTINCT obligor_id) AS obligor_count,
  sum(amount) AS amount_sum
FROM tidied
GROUP BY day_rk, CUBE (dep, currency)
