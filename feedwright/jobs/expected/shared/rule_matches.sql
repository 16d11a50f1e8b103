(r.dep IS NULL OR e.dep = r.dep)
  AND (r.first_day_rk IS NULL OR e.day_rk >= r.first_day_rk)
  AND (r.last_day_rk IS NULL OR e.day_rk <= r.last_day_rk)
