SELECT
    request_id, status_desc, type_desc, method_received_desc,
    created_date, status_date, updated_date,
    location_county, location_city, location_zip_code,
    location_x, location_y, location_lat, location_long,
    update_id AS last_update_id,
    CASE
        WHEN update_id IS NULL THEN 'kept'
        WHEN bool_or(update_id IS NULL) OVER (PARTITION BY request_id) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (SELECT * FROM @latest_versions UNION ALL BY NAME SELECT * FROM request_updates)
WHERE request_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id ORDER BY updated_date DESC NULLS LAST, update_id DESC NULLS LAST
)
