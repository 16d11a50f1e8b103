SELECT
  collateral_id,
  CAST(ordinal AS INTEGER) AS ordinal,
  valuations[ordinal].valued_dt AS valued_dt,
  valuations[ordinal].amount AS amount,
  nullif(regexp_replace(site.city, {{outer_blanks}}), '') AS city,
  to_json(tags)::VARCHAR AS tags_json
FROM (
  SELECT *, unnest(CASE WHEN len(valuations) > 0 THEN generate_series(1, len(valuations)) ELSE [0] END) AS ordinal
  FROM collateral
)
