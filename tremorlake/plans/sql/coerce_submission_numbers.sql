-- The leading integer of each submission's year and the leading decimal number of its magnitude.
WITH s AS (SELECT submission_id, any_value(region) AS region,
         TRY_CAST(nullif(regexp_extract(any_value(year), '^[\s\x0B\p{Zs}\x{2028}\x{2029}\x{FEFF}]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS year,
         TRY_CAST(nullif(regexp_extract(any_value(magnitude), '^[\s\x0B\p{Zs}\x{2028}\x{2029}\x{FEFF}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS m
  FROM quake_submissions GROUP BY submission_id)
SELECT submission_id, year, CASE WHEN NOT isinf(m) THEN m END AS magnitude FROM s
