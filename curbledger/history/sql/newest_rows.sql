SELECT *, count(*) OVER (PARTITION BY request_id) AS row_count
FROM input_rows
WHERE request_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id
    ORDER BY
        updated_date DESC NULLS LAST,
        status_desc DESC NULLS LAST,
        type_desc DESC NULLS LAST,
        method_received_desc DESC NULLS LAST,
        created_date DESC NULLS LAST,
        status_date DESC NULLS LAST,
        location_county DESC NULLS LAST,
        location_city DESC NULLS LAST,
        location_zip_code DESC NULLS LAST,
        location_x DESC NULLS LAST,
        location_y DESC NULLS LAST,
        location_lat DESC NULLS LAST,
        location_long DESC NULLS LAST
)
