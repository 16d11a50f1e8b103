-- One row per obligor. Whoever runs this slice registers mask_name first.
SELECT obligor_id, mask_name(obligor_name) AS masked_name, credit_limit
FROM db.obligors
