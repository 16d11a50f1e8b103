WITH slices AS (
  SELECT
    feed_name,
    slice_id,
    coalesce(stem, replace(table_name, '{ENV}', '')) AS stem,
    rtrim(replace(tmp_location, '{aws_acct_id}', '000000000000'), '/') AS staging_root,
    rtrim(replace(feed_location, '{aws_acct_id}', '000000000000'), '/') AS target,
    CASE
      WHEN coalesce('' IN (tmp_location, feed_location, feed_table_db, table_name, delimiter), true)
        THEN 'missing_value'
      WHEN count(*) OVER (PARTITION BY feed_name, s.stem) > 1 THEN 'duplicate_stem'
      WHEN slice_id IS NOT NULL AND sql_text IS NULL THEN 'missing_sql'
    END AS problem
  FROM feed_specs LEFT JOIN feed_slices s USING (feed_name)
)
SELECT
  feed_name,
  coalesce(s.slice_id, 'FEED_TBL') AS slice_id,
  stem,
  problem,
  CASE WHEN problem IS NULL THEN concat_ws('/', staging_root, s.slice_id, stem || '_20231114') END AS staging_folder,
  CASE WHEN problem IS NULL THEN target || '/' || stem || '_back_feed_2311140443.txt.gz' END AS data_path
FROM slices s
