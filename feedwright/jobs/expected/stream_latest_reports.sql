SELECT exposure_id, amount, updated_ts, loaded_ts, count(*) OVER (PARTITION BY exposure_id) AS report_count
FROM exposures
QUALIFY row_number() OVER (PARTITION BY exposure_id {{latest_first}}) = 1
