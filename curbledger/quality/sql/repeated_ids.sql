SELECT
    request_id,
    count(*) AS row_count,
    count(DISTINCT request) AS version_count,
    concat_ws(
        ',',
        if(count(DISTINCT [status_desc]) > 1, 'status_desc', NULL),
        if(count(DISTINCT [type_desc]) > 1, 'type_desc', NULL),
        if(count(DISTINCT [method_received_desc]) > 1, 'method_received_desc', NULL),
        if(count(DISTINCT [created_date]) > 1, 'created_date', NULL),
        if(count(DISTINCT [status_date]) > 1, 'status_date', NULL),
        if(count(DISTINCT [updated_date]) > 1, 'updated_date', NULL),
        if(count(DISTINCT [location_county]) > 1, 'location_county', NULL),
        if(count(DISTINCT [location_city]) > 1, 'location_city', NULL),
        if(count(DISTINCT [location_zip_code]) > 1, 'location_zip_code', NULL),
        if(count(DISTINCT [location_x]) > 1, 'location_x', NULL),
        if(count(DISTINCT [location_y]) > 1, 'location_y', NULL),
        if(count(DISTINCT [location_lat]) > 1, 'location_lat', NULL),
        if(count(DISTINCT [location_long]) > 1, 'location_long', NULL)
    ) AS differing_columns
FROM raw_requests AS request
WHERE request_id IS NOT NULL
GROUP BY request_id
HAVING count(*) > 1
