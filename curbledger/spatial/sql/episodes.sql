WITH gaps AS (
    SELECT *, lag(created_date) OVER (
        PARTITION BY location_lat, location_long, type_desc ORDER BY created_date
    ) + INTERVAL 720 HOUR < created_date AS follows_gap
    FROM @located_requests
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (
        PARTITION BY location_lat, location_long, type_desc ORDER BY created_date
    ) AS episode
    FROM gaps
)
SELECT
    location_lat, location_long, type_desc,
    min(created_date) AS first_created,
    max(created_date) AS last_created,
    count(DISTINCT request_id) AS requests
FROM numbered
GROUP BY location_lat, location_long, type_desc, episode
HAVING requests > 1
