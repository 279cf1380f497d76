WITH points AS (
    SELECT location_lat AS lat, location_long AS lon FROM raw_requests
    WHERE NOT isnan(location_lat) AND NOT isnan(location_long)
),
counts (check_name, tested_rows, failed_rows) AS (
    SELECT 'status_before_created', count(*), count(*) FILTER (status_date < created_date)
    FROM raw_requests WHERE status_date IS NOT NULL AND created_date IS NOT NULL
    UNION ALL
    SELECT 'updated_before_status', count(*), count(*) FILTER (updated_date < status_date)
    FROM raw_requests WHERE updated_date IS NOT NULL AND status_date IS NOT NULL
    UNION ALL
    SELECT 'point_out_of_range', count(*), count(*) FILTER (abs(lat) > 90 OR abs(lon) > 180)
    FROM points
    UNION ALL
    SELECT 'point_zero', count(*), count(*) FILTER (lat = 0 AND lon = 0) FROM points
    UNION ALL
    SELECT 'zip_format', count(*), count(*) FILTER (location_zip_code NOT SIMILAR TO '[0-9]{5}')
    FROM raw_requests WHERE location_zip_code IS NOT NULL
    UNION ALL
    SELECT 'zip_unknown', count(*), count(*) - count(zip_code)
    FROM raw_requests LEFT JOIN zip_areas ON zip_code = location_zip_code
    WHERE location_zip_code IS NOT NULL
)
SELECT *, failed_rows / nullif(tested_rows, 0) AS failed_share FROM counts
