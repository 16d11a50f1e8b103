md5(any_value(header) || chr(10) || string_agg(record || chr(10), '' ORDER BY exposure_id, record))
