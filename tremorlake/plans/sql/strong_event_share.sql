-- Per region over all years: quakes, strong quakes, the strong share and its 95% Wilson score interval.
WITH enriched AS (SELECT file_name, line_no, event_time, left(event_time, 4) AS year,
         CASE WHEN regexp_full_match(mag, '[ \t\n\x0B\f\r]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*')
              THEN TRY_CAST(mag AS DOUBLE) END AS mag,
         trim(CASE WHEN strpos(place, ',') > 0
                   THEN regexp_replace(split_part(place, ',', -1), '^[ \t\n\x0B\f\r]+', '')
                   ELSE place END, ' ') AS region
  FROM quake_catalog
  WHERE event_time IS NOT NULL AND event_time <> 'time'),
clean AS (SELECT * FROM enriched WHERE mag IS NOT NULL AND regexp_full_match(year, '[0-9]{4}') AND region IS NOT NULL AND region <> ''),
r AS (SELECT region, CAST(count(*) AS BIGINT) AS num_quakes, CAST(count_if(mag >= 5.0) AS BIGINT) AS num_strong_quakes
      FROM clean GROUP BY region),
s AS (SELECT *, num_strong_quakes / num_quakes AS p, 1.959963984540054 * 1.959963984540054 AS z2, CAST(num_quakes AS DOUBLE) AS n FROM r)
SELECT region, num_quakes, num_strong_quakes, p AS strong_share,
       (p + z2 / (2 * n)) / (1 + z2 / n) - 1.959963984540054 * sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n) AS share_low,
       (p + z2 / (2 * n)) / (1 + z2 / n) + 1.959963984540054 * sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n) AS share_high
FROM s
