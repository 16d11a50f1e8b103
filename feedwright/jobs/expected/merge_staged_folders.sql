SELECT folder, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT folder, string_split(regexp_replace(plain, '\n$', ''), chr(10)) AS lines FROM ({{merged_folders}}))
