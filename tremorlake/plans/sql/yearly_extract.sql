-- Catalog rows of whole years 2015 to 2024 with magnitude 4.0 or more, plus their year.
WITH r AS (
  SELECT *, left(event_time, 4) AS year,
         CASE WHEN regexp_full_match(mag, '[ \t\n\x0B\f\r]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*')
              THEN TRY_CAST(mag AS DOUBLE) END AS m
  FROM quake_catalog)
SELECT * EXCLUDE (m) FROM r
WHERE regexp_full_match(year, '[0-9]{4}') AND TRY_CAST(year AS INTEGER) BETWEEN 2015 AND 2024 AND m >= 4.0
