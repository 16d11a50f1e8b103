"""DuckDB reference queries that the tests compare the corpus jobs against, covering the results SQL can express."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

BASE_LICENSE_POSITIONS_SQL = r"""
WITH split AS (
  SELECT doc_id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents),
found AS (
  SELECT doc_id, words,
         [i - 1 FOR i IN range(1, len(words) + 1)
          IF words[i] IN ('mit', 'apache') AND words[i + 1] = 'license'
          OR words[i] = 'general' AND words[i + 1] = 'public' AND words[i + 2] = 'license'] AS places
  FROM split)
SELECT doc_id, len(words) AS n_words, len(places) AS n_base,
       list_min(places) AS first_word, list_max(places) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(
         [replace(words[place + 1], 'general', 'gpl') FOR place IN places])), ','), '') AS base_labels
FROM found
"""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
         ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT parts.*, best.rule, best.verdict
FROM parts
LEFT JOIN LATERAL (
  SELECT rules.host || rules.path AS rule, rules.verdict
  FROM rules
  WHERE ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
  ORDER BY length(rule) DESC
  LIMIT 1) best ON true
"""
