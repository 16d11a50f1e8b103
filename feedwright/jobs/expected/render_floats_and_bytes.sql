SELECT collateral_id, concat(
  collateral_id, '|', numbers[1], '|', numbers[2], '|',
  '[' || rtrim(regexp_replace(hex(deed_ref), '..', '\0 ', 'g')) || ']'
) AS record
FROM (
  SELECT *, list_transform([haircut, market_value], lambda x: CASE
    WHEN isnan(x) THEN 'NaN'
    WHEN isinf(x) THEN replace(x::VARCHAR, 'inf', 'Infinity')
    WHEN x = 0 OR abs(x) >= 0.001 AND abs(x) < 1e7 THEN x::VARCHAR
    ELSE regexp_replace(
      list_filter(
        list_transform(range(1, 17), lambda places: printf('%.' || places || 'e', x)),
        lambda text: text::DOUBLE = x
      )[1],
      'e\+?(-?)0*', 'E\1'
    )
  END) AS numbers
  FROM collateral
)
