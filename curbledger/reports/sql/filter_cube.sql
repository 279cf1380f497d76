SELECT
    year, method_received, status_desc, location_county,
    count(*) AS requests,
    count(DISTINCT request_id) AS distinct_requests,
    avg(case_duration_days) AS mean_duration_days
FROM @curated_requests
GROUP BY CUBE (year, method_received, status_desc, location_county)
HAVING count(*) > 0
