SELECT
  e.day_rk, e.dep, row_count, CAST(count(stem) AS INTEGER) AS slice_count, string_agg(stem, ',' ORDER BY stem) AS stems
FROM (SELECT day_rk, dep, count(*) AS row_count FROM exposures GROUP BY ALL) e
LEFT JOIN slice_rules r ON {{rule_matches}}
GROUP BY e.day_rk, e.dep, row_count
