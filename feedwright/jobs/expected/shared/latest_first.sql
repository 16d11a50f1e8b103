ORDER BY updated_ts DESC NULLS LAST, loaded_ts DESC NULLS LAST, amount DESC NULLS LAST
