[
  exposure_id::VARCHAR, obligor_id::VARCHAR, product, currency, amount::VARCHAR, default_prob::VARCHAR,
  defaulted::VARCHAR, maturity_dt::VARCHAR, note, strftime(booked_ts, '%Y-%m-%d %H:%M:%S'),
  strftime(updated_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
  strftime(loaded_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), dep, day_rk
]
