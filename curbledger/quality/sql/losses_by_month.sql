WITH judged AS (
    SELECT
        date_trunc('month', created_date)::DATE AS created_month,
        count(*) OVER (PARTITION BY created_month) AS month_rows,
        concat_ws(
            ',',
            if(request_id IS NULL, 'request_id', NULL),
            if(status_desc IS NULL, 'status_desc', NULL),
            if(type_desc IS NULL, 'type_desc', NULL),
            if(method_received_desc IS NULL, 'method_received_desc', NULL),
            if(created_date IS NULL, 'created_date', NULL),
            if(status_date IS NULL, 'status_date', NULL),
            if(updated_date IS NULL, 'updated_date', NULL),
            if(location_county IS NULL, 'location_county', NULL),
            if(location_city IS NULL, 'location_city', NULL),
            if(location_zip_code IS NULL, 'location_zip_code', NULL),
            if(location_x IS NULL OR isnan(location_x), 'location_x', NULL),
            if(location_y IS NULL OR isnan(location_y), 'location_y', NULL),
            if(location_lat IS NULL OR isnan(location_lat), 'location_lat', NULL),
            if(location_long IS NULL OR isnan(location_long), 'location_long', NULL)
        ) AS missing_columns
    FROM raw_requests
)
SELECT
    created_month,
    missing_columns,
    count(*) AS dropped_rows,
    count(*) / month_rows AS month_share,
    list_has_all(
        ['updated_date', 'location_x', 'location_y'], string_split(missing_columns, ',')
    ) AS only_unpublished
FROM judged
WHERE missing_columns <> ''
GROUP BY created_month, missing_columns, month_rows
