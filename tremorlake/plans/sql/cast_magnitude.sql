-- Each catalog row's magnitude text read as a double, null when it is not a number.
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(mag, '[ \t\n\x0B\f\r]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*')
            THEN TRY_CAST(mag AS DOUBLE) END AS mag
FROM quake_catalog
