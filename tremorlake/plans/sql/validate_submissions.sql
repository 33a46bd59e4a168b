-- Each submission accepted or rejected, with the first failing field.
WITH s AS (SELECT submission_id, any_value(region) AS region,
         TRY_CAST(nullif(regexp_extract(any_value(year), '^[\s\x0B\p{Zs}\x{2028}\x{2029}\x{FEFF}]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS year,
         TRY_CAST(nullif(regexp_extract(any_value(magnitude), '^[\s\x0B\p{Zs}\x{2028}\x{2029}\x{FEFF}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS m
  FROM quake_submissions GROUP BY submission_id),
v AS (SELECT submission_id, region, year, CASE WHEN NOT isinf(m) THEN m END AS magnitude FROM s),
r AS (SELECT *, CASE WHEN region IS NULL OR region = '' THEN 'region'
                     WHEN year IS NULL THEN 'year'
                     WHEN magnitude IS NULL THEN 'magnitude' END AS reason FROM v)
SELECT submission_id, region, year, magnitude, reason IS NULL AS accepted, reason FROM r
