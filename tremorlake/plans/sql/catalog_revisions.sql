-- Events with more than one update time: version count, first and latest magnitude, and the change.
WITH rows AS (
  SELECT id, updated, CASE WHEN regexp_full_match(mag, '[ \t\n\x0B\f\r]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*')
            THEN TRY_CAST(mag AS DOUBLE) END AS mag
  FROM quake_catalog
  WHERE event_time IS NOT NULL AND event_time <> 'time' AND id IS NOT NULL AND updated IS NOT NULL),
versions AS (SELECT id, updated, max(mag) AS mag FROM rows GROUP BY id, updated),
per_id AS (
  SELECT id, CAST(count(*) AS BIGINT) AS num_versions, min(updated) AS first_updated,
         max(updated) AS last_updated, first(mag ORDER BY updated) AS first_mag, last(mag ORDER BY updated) AS last_mag
  FROM versions GROUP BY id)
SELECT *, last_mag - first_mag AS mag_change FROM per_id WHERE num_versions > 1
