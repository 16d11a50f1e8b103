WITH files AS (
  SELECT
    stem,
    run_rk,
    lag(run_rk) OVER runs AS previous_rk,
    lead(run_rk) OVER runs AS next_rk,
    list_filter(
      string_split(split_part(chr(10) || decode(content), chr(10) || '#', 1), chr(10)), lambda line: contains(line, '|')
    ) AS lines
  FROM ({{bundle_members}})
  WHERE step = 3
  WINDOW runs AS (PARTITION BY stem ORDER BY run_rk)
),
declared AS (
  SELECT *, split_part(line, '|', 1) AS col_name, line[strpos(line, '|') + 1:] AS kind
  FROM (SELECT *, generate_subscripts(lines, 1)::INTEGER AS place, unnest(lines) AS line FROM files)
  QUALIFY row_number() OVER (PARTITION BY stem, run_rk, col_name ORDER BY place) = 1
)
SELECT
  stem,
  run_rk,
  col_name,
  CASE
    WHEN a.place IS NULL THEN 'added'
    WHEN b.place IS NULL THEN 'dropped'
    WHEN a.kind <> b.kind THEN 'retyped'
    WHEN a.place <> b.place THEN 'moved'
  END AS change_kind,
  a.kind AS old_type,
  b.kind AS new_type,
  a.place AS old_position,
  b.place AS new_position
FROM (SELECT * REPLACE (next_rk AS run_rk) FROM declared WHERE next_rk IS NOT NULL) a
FULL JOIN (SELECT * FROM declared WHERE previous_rk IS NOT NULL) b USING (stem, run_rk, col_name)
WHERE change_kind IS NOT NULL
