-- One row per pledged asset. Terms that are not valid JSON give nulls. The next valuation is due the agreed number
-- of months after the last.
WITH parsed AS (
  SELECT
    collateral_id,
    terms,
    from_json(
      terms,
      'lien_rank STRING, _fault STRING',
      map('columnNameOfCorruptRecord', '_fault', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')
    ) AS strict_reading,
    array_join(sort_array(array_distinct(tags)), ',') AS tag_list,
    array_max(valuations.amount) AS top_valuation,
    array_max(valuations.valued_dt) AS last_valued_dt
  FROM db.collateral
),
checked AS (
  SELECT
    * EXCEPT (terms, strict_reading),
    -- Parsers stop after the first value. Only a text with nothing after that value is one element of both lists.
    CASE
      WHEN strict_reading._fault IS NULL
        AND json_array_length('[' || terms || ']') = 1
        AND json_array_length('[' || terms || ', 0]') = 2
      THEN terms
    END AS terms
  FROM parsed
)
SELECT
  collateral_id,
  try_cast(get_json_object(terms, '$.lien_rank') AS INT) AS lien_rank,
  get_json_object(terms, '$.insurer.name') AS insurer,
  tag_list,
  top_valuation,
  last_valued_dt,
  add_months(last_valued_dt, try_cast(get_json_object(terms, '$.review_months') AS INT)) AS next_review_dt
FROM checked
