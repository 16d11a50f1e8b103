(CASE WHEN regexp_full_match(day_rk, '[0-9]{8}') THEN CAST(try_strptime(day_rk, '%Y%m%d') AS DATE) END)
