SELECT stem, count(exposure_id) AS row_count, row_count > 0 AS ok, row_count > 0 AS has_marker
FROM slice_rules r LEFT JOIN exposures e ON {{rule_matches}}
GROUP BY stem
