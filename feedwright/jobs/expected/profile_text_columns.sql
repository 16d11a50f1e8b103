SELECT
  col_name,
  count(exposure_id) FILTER (text IS NULL) AS null_count,
  count(*) FILTER (regexp_full_match(text, '[\x00-\x20]*')) AS blank_count,
  count(*) FILTER (regexp_replace(text, {{outer_blanks}}) NOT IN (text, '')) AS padded_count,
  count(*) FILTER (contains(text, '|')) AS delimiter_count,
  count(*) FILTER (contains(text, '"')) AS quote_count,
  count(*) FILTER (regexp_matches(text, '[\r\n]')) AS line_break_count,
  count(*) FILTER (regexp_matches(text, '[^\x00-\x7f]')) AS non_ascii_count,
  coalesce(max(strlen(text)), 0) AS max_bytes
FROM (VALUES ('product'), ('currency'), ('note'), ('dep'), ('day_rk')) names(col_name)
LEFT JOIN (FROM exposures UNPIVOT INCLUDE NULLS (text FOR col_name IN (product, currency, note, dep, day_rk)))
  USING (col_name)
GROUP BY col_name
