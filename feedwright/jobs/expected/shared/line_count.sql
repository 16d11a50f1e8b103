CAST(1 + coalesce(sum(1 + strlen(record) - strlen(replace(record, chr(10), ''))), 0) AS BIGINT)
