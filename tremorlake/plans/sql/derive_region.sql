-- The region of each catalog row's place: after the last comma minus leading white space, spaces trimmed.
SELECT file_name, line_no,
       trim(CASE WHEN strpos(place, ',') > 0
                 THEN regexp_replace(split_part(place, ',', -1), '^[ \t\n\x0B\f\r]+', '')
                 ELSE place END, ' ') AS region
FROM quake_catalog
