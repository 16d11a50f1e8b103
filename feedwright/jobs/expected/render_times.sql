SELECT exposure_id, records[1] AS utc_record, records[2] AS local_record
FROM (
  SELECT exposure_id, list_transform(['UTC', 'America/New_York'], lambda place: concat(
    exposure_id, '|', maturity_dt, '|', strftime(booked_ts, '%Y-%m-%d %H:%M:%S'), '|',
    strftime(timezone(place, updated_ts), '%Y-%m-%d %H:%M:%S'), '|',
    strftime(timezone(place, loaded_ts), '%Y-%m-%d %H:%M:%S')
  )) AS records
  FROM exposures
)
