-- Each lookup request accepted when region and year are both non-empty, with its key.
SELECT request_id, region, year,
       coalesce(region <> '' AND year <> '', false) AS accepted,
       CASE WHEN region <> '' AND year <> '' THEN region || '_' || year END AS region_year
FROM stats_requests
