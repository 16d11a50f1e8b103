SELECT exposure_id, records[1] AS pipe_record, records[2] AS comma_record, records[3] AS tab_record
FROM (
  SELECT exposure_id, list_transform(['|', ',', chr(9)], lambda sep: {{record}}) AS records
  FROM (SELECT exposure_id, [note, exposure_id::VARCHAR, product] AS fields FROM exposures)
)
