SELECT exposure_id, record FROM ({{exposure_records}})
