CAST(strlen(any_value(header)) + 1 + sum(strlen(record) + 1) AS BIGINT)
