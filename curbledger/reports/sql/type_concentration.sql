WITH counts AS (
    SELECT location_zip_code, type_desc, count(*) AS requests FROM @curated_requests GROUP BY ALL
)
SELECT
    *,
    requests / sum(requests) OVER (PARTITION BY location_zip_code) AS local_share,
    sum(requests) OVER (PARTITION BY type_desc) / sum(requests) OVER () AS overall_share,
    local_share / overall_share AS concentration
FROM counts
