-- Lookups answered from the serving table alone: counts with absent as 0, labels falling back to the request.
SELECT r.request_id,
       CASE WHEN s.region <> '' THEN s.region ELSE r.region END AS region,
       CASE WHEN s.year <> '' THEN s.year ELSE r.year END AS year,
       CAST(coalesce(s.num_quakes, 0) AS BIGINT) AS num_quakes,
       CAST(coalesce(s.num_strong_quakes, 0) AS BIGINT) AS num_strong_quakes,
       s.avg_mag, s.max_mag
FROM stats_requests r LEFT JOIN serving_snapshot s ON s.region_year = r.region || '_' || r.year
WHERE r.region <> '' AND r.year <> ''
