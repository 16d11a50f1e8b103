SELECT CAST(generate_subscripts(lines, 1) AS INTEGER) AS ordinal, unnest(lines) AS line
FROM (SELECT [
  'exposure_id|bigint', 'obligor_id|bigint', 'product|string', 'currency|string', 'amount|decimal(18,2)',
  'default_prob|decimal(7,6)', 'defaulted|boolean', 'maturity_dt|date', 'note|string', 'booked_ts|timestamp_ntz',
  'updated_ts|timestamp', 'loaded_ts|timestamp', 'dep|string', 'day_rk|string'
] AS lines)
