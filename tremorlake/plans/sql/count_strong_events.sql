-- Valid catalog events of magnitude 5.0 or more per (region, year), 0 when none.
WITH enriched AS (SELECT file_name, line_no, event_time, left(event_time, 4) AS year,
         CASE WHEN regexp_full_match(mag, '[ \t\n\x0B\f\r]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*')
              THEN TRY_CAST(mag AS DOUBLE) END AS mag,
         trim(CASE WHEN strpos(place, ',') > 0
                   THEN regexp_replace(split_part(place, ',', -1), '^[ \t\n\x0B\f\r]+', '')
                   ELSE place END, ' ') AS region
  FROM quake_catalog
  WHERE event_time IS NOT NULL AND event_time <> 'time'),
clean AS (SELECT * FROM enriched WHERE mag IS NOT NULL AND regexp_full_match(year, '[0-9]{4}') AND region IS NOT NULL AND region <> '')
SELECT region, year, CAST(count_if(mag >= 5.0) AS BIGINT) AS num_strong_quakes FROM clean GROUP BY region, year
