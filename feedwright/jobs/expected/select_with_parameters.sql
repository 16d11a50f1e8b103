SELECT binding, exposure_id, amount, dep, day_rk
FROM exposures
JOIN (VALUES
  (1, 'sales', '20231101', '20231113'), (2, 'ds', '20231113', '20231113'),
  (3, 'x'' OR ''1''=''1', '20231101', '20231113')
) bindings(binding, unit, first_day, last_day) ON dep = unit AND day_rk BETWEEN first_day AND last_day
