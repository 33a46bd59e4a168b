-- Enriched catalog rows with their serving key region || '_' || year.
WITH enriched AS (SELECT file_name, line_no, event_time, left(event_time, 4) AS year,
         CASE WHEN regexp_full_match(mag, '[ \t\n\x0B\f\r]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*')
              THEN TRY_CAST(mag AS DOUBLE) END AS mag,
         trim(CASE WHEN strpos(place, ',') > 0
                   THEN regexp_replace(split_part(place, ',', -1), '^[ \t\n\x0B\f\r]+', '')
                   ELSE place END, ' ') AS region
  FROM quake_catalog
  WHERE event_time IS NOT NULL AND event_time <> 'time')
SELECT file_name, line_no, region, year, region || '_' || year AS region_year FROM enriched
