-- One row per valuation of a pledged asset, numbered from 1, and one numbered 0 for an asset that has none.
SELECT collateral_id, coalesce(place + 1, 0) AS ordinal, valuation.valued_dt, valuation.amount, city, tags_json
FROM (SELECT collateral_id, valuations, site.city AS city, to_json(tags) AS tags_json FROM db.collateral)
LATERAL VIEW OUTER posexplode(valuations) AS place, valuation
