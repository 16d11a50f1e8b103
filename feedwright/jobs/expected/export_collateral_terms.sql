SELECT
  collateral_id,
  try_cast(parsed ->> '$.lien_rank' AS INTEGER) AS lien_rank,
  nullif(regexp_replace(parsed ->> '$.insurer.name', {{outer_blanks}}), '') AS insurer,
  nullif(regexp_replace(array_to_string(list_sort(list_distinct(tags)), ','), {{outer_blanks}}), '') AS tag_list,
  list_max(list_transform(valuations, lambda v: v.amount)) AS top_valuation,
  list_max(list_transform(valuations, lambda v: v.valued_dt)) AS last_valued_dt,
  CAST(last_valued_dt + to_months(try_cast(parsed ->> '$.review_months' AS INTEGER)) AS DATE) AS next_review_dt
FROM (SELECT *, CASE WHEN json_valid(terms) THEN terms END AS parsed FROM collateral)
