WITH edges AS (
    SELECT zip_code, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
    FROM zip_areas
    WHERE len(boundary) >= 3
        AND len(boundary) = len([c FOR c IN boundary IF isfinite(c.lat) AND isfinite(c.lon)])
),
points AS (SELECT DISTINCT location_lat AS lat, location_long AS lon FROM raw_requests),
inside AS (
    SELECT lat, lon, zip_code
    FROM points JOIN edges ON lat >= least(a.lat, b.lat) AND lat < greatest(a.lat, b.lat)
    WHERE lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / nullif(b.lat - a.lat, 0)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
),
located AS (SELECT lat, lon, min(zip_code) AS located_zip FROM inside GROUP BY ALL)
SELECT
    request_id, location_lat, location_long, location_zip_code, located_zip,
    CASE
        WHEN located_zip IS NULL THEN 'unlocated'
        WHEN location_zip_code IS NULL THEN 'filled'
        WHEN location_zip_code = located_zip THEN 'agrees'
        ELSE 'differs'
    END AS verdict
FROM raw_requests LEFT JOIN located ON lat = location_lat AND lon = location_long
