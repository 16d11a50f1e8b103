('exposure_id|obligor_id|product|currency|amount|default_prob|defaulted|maturity_dt|note|'
  || 'booked_ts|updated_ts|loaded_ts|dep|day_rk')
