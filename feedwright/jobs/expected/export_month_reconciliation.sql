WITH november AS (SELECT exposure_id, amount FROM exposures WHERE day_rk BETWEEN '20231101' AND '20231130'),
october AS (SELECT exposure_id, amount FROM exposures WHERE day_rk BETWEEN '20231001' AND '20231031')
SELECT 'either' AS section, * FROM (FROM november UNION FROM october)
UNION ALL SELECT 'both', * FROM (FROM november INTERSECT FROM october)
UNION ALL SELECT 'new', * FROM (FROM november EXCEPT FROM october)
UNION ALL SELECT 'surplus', * FROM (FROM november EXCEPT ALL FROM october)
