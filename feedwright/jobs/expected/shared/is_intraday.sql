(day_rk = '20231110' AND dep = 'sales' OR day_rk = '20231111' AND dep = 'analytics'
  OR day_rk = '20231112' AND dep = 'de' OR day_rk = '20231113' AND dep = 'ds')
