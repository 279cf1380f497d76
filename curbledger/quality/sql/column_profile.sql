WITH cells AS (
    SELECT 'request_id' AS column_name, request_id AS text
        FROM raw_requests
    UNION ALL BY NAME SELECT 'status_desc' AS column_name, status_desc AS text
        FROM raw_requests
    UNION ALL BY NAME SELECT 'type_desc' AS column_name, type_desc AS text
        FROM raw_requests
    UNION ALL BY NAME SELECT 'method_received_desc' AS column_name, method_received_desc AS text
        FROM raw_requests
    UNION ALL BY NAME SELECT 'created_date' AS column_name, created_date AS time
        FROM raw_requests
    UNION ALL BY NAME SELECT 'status_date' AS column_name, status_date AS time
        FROM raw_requests
    UNION ALL BY NAME SELECT 'updated_date' AS column_name, updated_date AS time
        FROM raw_requests
    UNION ALL BY NAME SELECT 'location_county' AS column_name, location_county AS text
        FROM raw_requests
    UNION ALL BY NAME SELECT 'location_city' AS column_name, location_city AS text
        FROM raw_requests
    UNION ALL BY NAME SELECT 'location_zip_code' AS column_name, location_zip_code AS text
        FROM raw_requests
    UNION ALL BY NAME SELECT 'location_x' AS column_name, location_x AS number
        FROM raw_requests
    UNION ALL BY NAME SELECT 'location_y' AS column_name, location_y AS number
        FROM raw_requests
    UNION ALL BY NAME SELECT 'location_lat' AS column_name, location_lat AS number
        FROM raw_requests
    UNION ALL BY NAME SELECT 'location_long' AS column_name, location_long AS number
        FROM raw_requests
)
SELECT
    column_name,
    count(cells.column_name) AS total_rows,
    total_rows - count(text) - count(time) - count(number) AS null_rows,
    count(*) FILTER (isnan(number)) AS nan_rows,
    count(*) FILTER (replace(text, ' ', '') = '') AS blank_rows,
    count(DISTINCT text) + count(DISTINCT time)
        + count(DISTINCT number) FILTER (NOT isnan(number)) AS distinct_values,
    max(length(text))::INTEGER AS max_length
FROM (SELECT column_name FROM (DESCRIBE raw_requests)) LEFT JOIN cells USING (column_name)
GROUP BY column_name
