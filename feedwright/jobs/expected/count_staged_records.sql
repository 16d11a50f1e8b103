WITH pieces AS (
  SELECT folder, generate_subscripts(between_quotes, 1) % 2 = 1 AS outside, unnest(between_quotes) AS piece
  FROM (SELECT folder, string_split(content, '"') AS between_quotes FROM staged_files WHERE file_name LIKE '%.csv')
)
SELECT
  folder,
  CAST(sum(line_feeds) FILTER (outside) AS BIGINT) AS row_count,
  CAST(coalesce(sum(line_feeds) FILTER (NOT outside), 0) AS BIGINT) AS inner_lf_count,
  row_count + inner_lf_count + 1 AS data_total_records
FROM (SELECT *, len(string_split(piece, chr(10))) - 1 AS line_feeds FROM pieces)
GROUP BY folder
