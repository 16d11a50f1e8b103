SELECT stem, coalesce(nullif({{record}}, ''), '""') AS record, count(*) AS row_count
FROM (
  SELECT 'feed_pair' AS stem, '|' AS sep, [note, maturity_dt::VARCHAR] AS fields FROM exposures
  UNION ALL
  SELECT 'feed_single', '|', [note] FROM exposures
)
GROUP BY ALL
