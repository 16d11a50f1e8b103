SELECT dep, count(*) AS row_count, {{plain_bytes}} AS estimated_bytes
FROM ({{exposure_records}})
WHERE regexp_full_match(dep, '[a-z]+')
GROUP BY dep
