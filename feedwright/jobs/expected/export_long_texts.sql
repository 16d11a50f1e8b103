WITH texts AS (
  SELECT
    'documents' AS stem, doc_id AS id, 'doc_id|text|lang|source|n_chars' AS header, '|' AS sep,
    [doc_id::VARCHAR, text, lang, source, n_chars::VARCHAR] AS fields
  FROM documents
  UNION ALL
  SELECT 'pages', page_id, 'page_id|url|html', '|', [page_id::VARCHAR, url, html] FROM pages
)
SELECT
  stem,
  count(*) AS row_count,
  {{line_count}} AS data_total_records,
  {{plain_bytes}} AS plain_bytes,
  md5(any_value(header) || chr(10) || string_agg(record || chr(10), '' ORDER BY id)) AS checksum
FROM (SELECT *, {{record}} AS record FROM texts)
GROUP BY stem
