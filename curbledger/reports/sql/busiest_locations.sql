SELECT
    (row_number() OVER (ORDER BY count(*) DESC, location_lat, location_long))::INTEGER
        AS location_rank,
    location_lat,
    location_long,
    count(*) AS approx_requests
FROM raw_requests
WHERE isfinite(location_lat) AND isfinite(location_long)
GROUP BY location_lat, location_long
QUALIFY location_rank <= 20
