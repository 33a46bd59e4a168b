-- The serving row of each accepted request's exact key, if any.
SELECT r.request_id, r.region || '_' || r.year AS region_year, s.region_year IS NOT NULL AS found,
       s.region, s.year, s.num_quakes, s.avg_mag, s.max_mag, s.num_strong_quakes
FROM stats_requests r LEFT JOIN serving_snapshot s ON s.region_year = r.region || '_' || r.year
WHERE r.region <> '' AND r.year <> ''
