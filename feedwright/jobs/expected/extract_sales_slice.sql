SELECT 'header' AS kind, 0 AS ordinal, {{exposure_header}} AS record
UNION ALL
SELECT 'ddl', ordinal, line FROM ({{exposure_ddl}})
UNION ALL
SELECT 'data', 0, record FROM ({{exposure_records}}) WHERE day_rk = '20231110' AND dep = 'sales'
