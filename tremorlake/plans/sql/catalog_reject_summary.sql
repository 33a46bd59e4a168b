-- Rejected catalog rows counted per export file and reason.
WITH r AS (
  SELECT file_name, line_no, event_time, left(event_time, 4) AS year,
         CASE WHEN regexp_full_match(mag, '[ \t\n\x0B\f\r]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*')
              THEN TRY_CAST(mag AS DOUBLE) END AS mag,
         trim(CASE WHEN strpos(place, ',') > 0
                   THEN regexp_replace(split_part(place, ',', -1), '^[ \t\n\x0B\f\r]+', '')
                   ELSE place END, ' ') AS region
  FROM quake_catalog),
c AS (
  SELECT file_name, line_no,
         CASE WHEN event_time IS NULL THEN 'no_time'
              WHEN event_time = 'time' THEN 'header'
              WHEN NOT coalesce(regexp_full_match(year, '[0-9]{4}'), false) THEN 'bad_year'
              WHEN mag IS NULL THEN 'bad_mag'
              WHEN region IS NULL OR region = '' THEN 'no_region' END AS reason
  FROM r)
SELECT file_name, reason, CAST(count(*) AS BIGINT) AS num_rows FROM c WHERE reason IS NOT NULL GROUP BY file_name, reason
