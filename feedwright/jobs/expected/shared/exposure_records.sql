SELECT * EXCLUDE (fields), {{record}} AS record, {{exposure_header}} AS header
FROM (SELECT *, '|' AS sep, {{exposure_fields}} AS fields FROM exposures)
