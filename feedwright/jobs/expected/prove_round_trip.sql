SELECT * REPLACE (
  nullif(regexp_replace(product, {{outer_blanks}}), '') AS product,
  nullif(regexp_replace(currency, {{outer_blanks}}), '') AS currency,
  nullif(regexp_replace(note, {{outer_blanks}}), '') AS note,
  date_trunc('second', booked_ts) AS booked_ts,
  date_trunc('second', updated_ts) AS updated_ts,
  date_trunc('second', loaded_ts) AS loaded_ts,
  nullif(regexp_replace(dep, {{outer_blanks}}), '') AS dep,
  nullif(regexp_replace(day_rk, {{outer_blanks}}), '') AS day_rk
)
FROM exposures
