SELECT file_name, base, step, octet_length(content) AS size_bytes, md5(content) AS file_md5
FROM ({{bundle_members}})
WHERE is_whole
