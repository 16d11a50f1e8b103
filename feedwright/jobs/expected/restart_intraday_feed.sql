SELECT
  'feed_intra_day_' || dep AS stem,
  CASE WHEN count(record) = 0 THEN 'empty' WHEN dep IN ('sales', 'analytics') THEN 'kept' ELSE 'delivered' END
    AS outcome,
  CASE WHEN count(record) = 0 THEN 0 ELSE 4 END AS file_count,
  count(record) AS row_count,
  CASE WHEN count(record) = 0 THEN 0 ELSE {{line_count}} END AS data_total_records,
  coalesce({{plain_bytes}}, 0) AS plain_bytes
FROM (VALUES ('sales'), ('analytics'), ('de'), ('ds')) units(dep)
LEFT JOIN (SELECT * FROM ({{exposure_records}}) WHERE {{is_intraday}}) USING (dep)
GROUP BY dep
