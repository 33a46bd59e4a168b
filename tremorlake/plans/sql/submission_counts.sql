-- Events and strong events per region_year that the accepted submissions alone would count.
WITH s AS (SELECT submission_id, any_value(region) AS region,
         TRY_CAST(nullif(regexp_extract(any_value(year), '^[\s\x0B\p{Zs}\x{2028}\x{2029}\x{FEFF}]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS year,
         TRY_CAST(nullif(regexp_extract(any_value(magnitude), '^[\s\x0B\p{Zs}\x{2028}\x{2029}\x{FEFF}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS m
  FROM quake_submissions GROUP BY submission_id),
v AS (SELECT submission_id, region, year, CASE WHEN NOT isinf(m) THEN m END AS magnitude FROM s)
SELECT region || '_' || CAST(year AS VARCHAR) AS region_year, CAST(count(*) AS BIGINT) AS num_quakes,
       CAST(count_if(magnitude >= 5.0) AS BIGINT) AS num_strong_quakes
FROM v WHERE region IS NOT NULL AND region <> '' AND year IS NOT NULL AND magnitude IS NOT NULL
GROUP BY 1
