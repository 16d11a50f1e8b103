SELECT day_rk, dep, count(*) AS row_count, sum(('0x' || md5(record)[:15])::BIGINT)::VARCHAR AS digest
FROM ({{exposure_records}})
GROUP BY day_rk, dep
