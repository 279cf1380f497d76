WITH usable AS (
    SELECT * FROM raw_requests
    WHERE COLUMNS(* EXCLUDE (updated_date, location_x, location_y)) IS NOT NULL
        AND NOT (isnan(location_lat) OR isnan(location_long))
),
standardized AS (
    SELECT * REPLACE (coalesce(city, location_city) AS location_city)
    FROM @title_cased(usable) LEFT JOIN city_aliases ON spelling = location_city
)
SELECT
    request_id, status_desc, type_desc, method_received, method_received_desc,
    created_date, strftime(created_date, '%Y%m') AS month_created,
    month, year, status_date, case_duration_days,
    location_county, location_city, location_zip_code, location_lat, location_long
FROM @derived_columns(standardized)
