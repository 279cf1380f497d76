WITH compared AS (
    SELECT
        coalesce(a.request_id, b.request_id) AS request_id,
        CASE
            WHEN a.request_id IS NULL THEN 'added'
            WHEN b.request_id IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change_kind,
        CASE WHEN change_kind = 'changed' THEN concat_ws(
            ',',
            if(a.status_desc IS DISTINCT FROM b.status_desc, 'status_desc', NULL),
            if(a.type_desc IS DISTINCT FROM b.type_desc, 'type_desc', NULL),
            if(a.method_received_desc IS DISTINCT FROM b.method_received_desc,
                'method_received_desc', NULL),
            if(a.created_date IS DISTINCT FROM b.created_date, 'created_date', NULL),
            if(a.status_date IS DISTINCT FROM b.status_date, 'status_date', NULL),
            if(a.updated_date IS DISTINCT FROM b.updated_date, 'updated_date', NULL),
            if(a.location_county IS DISTINCT FROM b.location_county, 'location_county', NULL),
            if(a.location_city IS DISTINCT FROM b.location_city, 'location_city', NULL),
            if(a.location_zip_code IS DISTINCT FROM b.location_zip_code,
                'location_zip_code', NULL),
            if(a.location_x IS DISTINCT FROM b.location_x, 'location_x', NULL),
            if(a.location_y IS DISTINCT FROM b.location_y, 'location_y', NULL),
            if(a.location_lat IS DISTINCT FROM b.location_lat, 'location_lat', NULL),
            if(a.location_long IS DISTINCT FROM b.location_long, 'location_long', NULL)
        ) END AS changed_columns,
        a.status_desc AS old_status,
        b.status_desc AS new_status,
        change_kind = 'changed' AND a.updated_date IS NOT DISTINCT FROM b.updated_date AS is_silent
    FROM @newest_rows(prior_requests) AS a
    FULL JOIN @newest_rows(raw_requests) AS b ON a.request_id = b.request_id
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
