-- The record made of the list of texts `fields`, joined by `sep`.
list_reduce(list_transform(fields, lambda v, place: coalesce(
  CASE
    WHEN regexp_matches(v, '^[\x00-\x20]*([^\x00-\x20][^\r\n]*[\r\n])|"')
      OR contains(regexp_replace(v, '^[\x00-\x20]+', ''), sep)
      OR (place = 1 AND starts_with(v, '#'))
    THEN '"' || replace(regexp_replace(v, {{outer_blanks}}), '"', '""') || '"'
    ELSE regexp_replace(v, {{outer_blanks}})
  END, '')), lambda joined, field: joined || sep || field)
