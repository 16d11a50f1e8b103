SELECT ddl_from, ordinal, split_part(line, '|', 1) AS col_name, split_part(line, '|', 2) AS data_type, line
FROM (
  SELECT 'table' AS ddl_from, * FROM ({{exposure_ddl}})
  UNION ALL
  SELECT 'result', *
  FROM (VALUES (1, 'exposure_id|bigint'), (2, 'balance|decimal(20,4)'), (3, 'maturity_year|int'), (4, 'day_rk|string'))
)
