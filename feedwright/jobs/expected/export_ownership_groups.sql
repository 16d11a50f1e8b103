WITH RECURSIVE walks AS (
  SELECT obligor_id, [obligor_id] AS path, parent_id AS next_id FROM obligors
  UNION ALL
  SELECT w.obligor_id, list_append(path, o.obligor_id), o.parent_id
  FROM walks w JOIN obligors o ON o.obligor_id = next_id
  WHERE NOT list_contains(path, next_id)
),
tops AS (
  SELECT obligor_id, path, coalesce(list_min(path[list_position(path, next_id):]), path[-1]) AS top_id
  FROM walks
  QUALIFY row_number() OVER (PARTITION BY obligor_id ORDER BY len(path) DESC) = 1
)
SELECT
  obligor_id,
  top_id,
  list_position(path, top_id) - 1 AS depth,
  CAST(coalesce(amount, 0) AS DECIMAL(28, 2)) AS own_amount,
  CAST(sum(coalesce(amount, 0)) OVER (PARTITION BY top_id) AS DECIMAL(28, 2)) AS group_amount
FROM tops
LEFT JOIN (SELECT obligor_id, sum(amount) AS amount FROM exposures WHERE day_rk = '20231113' GROUP BY ALL)
  USING (obligor_id)
