SELECT obligor_id, nullif(regexp_replace(masked, {{outer_blanks}}), '') AS masked_name, credit_limit
FROM (SELECT *, obligor_name[1] || regexp_replace(obligor_name[2:], '[^ ]', '*', 'g') AS masked FROM obligors)
