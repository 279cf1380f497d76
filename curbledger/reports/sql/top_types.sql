WITH counts AS (
    SELECT year, location_city, type_desc, count(*) AS requests FROM @curated_requests GROUP BY ALL
)
SELECT
    year,
    location_city,
    (row_number() OVER (place ORDER BY requests DESC, type_desc))::INTEGER AS type_rank,
    type_desc,
    requests,
    requests / sum(requests) OVER place AS city_share
FROM counts
WINDOW place AS (PARTITION BY year, location_city)
QUALIFY type_rank <= 10
