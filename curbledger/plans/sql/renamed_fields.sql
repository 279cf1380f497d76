-- The kept fields under their raw names, still as text.
SELECT * EXCLUDE (
    sr_location, sr_location_lat_long, sr_location_map_tile, sr_location_map_page,
    sr_location_street_name, sr_location_street_number, sr_location_council_district
) RENAME (
    sr_number AS request_id,
    sr_status_desc AS status_desc,
    sr_type_desc AS type_desc,
    sr_method_received_desc AS method_received_desc,
    sr_created_date AS created_date,
    sr_status_date AS status_date,
    sr_updated_date AS updated_date,
    sr_location_county AS location_county,
    sr_location_city AS location_city,
    sr_location_zip_code AS location_zip_code,
    sr_location_x AS location_x,
    sr_location_y AS location_y,
    sr_location_lat AS location_lat,
    sr_location_long AS location_long
)
FROM @source_fields
