-- The source fields of each payload that is a JSON object.
WITH objects AS MATERIALIZED (SELECT * FROM input_rows WHERE try(json_type(payload)) = 'OBJECT')
SELECT
    * EXCLUDE (payload),
    payload ->> 'sr_number' AS sr_number,
    payload ->> 'sr_status_desc' AS sr_status_desc,
    payload ->> 'sr_type_desc' AS sr_type_desc,
    payload ->> 'sr_method_received_desc' AS sr_method_received_desc,
    payload ->> 'sr_created_date' AS sr_created_date,
    payload ->> 'sr_status_date' AS sr_status_date,
    payload ->> 'sr_updated_date' AS sr_updated_date,
    payload ->> 'sr_location_county' AS sr_location_county,
    payload ->> 'sr_location_city' AS sr_location_city,
    payload ->> 'sr_location_zip_code' AS sr_location_zip_code,
    payload ->> 'sr_location_x' AS sr_location_x,
    payload ->> 'sr_location_y' AS sr_location_y,
    payload ->> 'sr_location_lat' AS sr_location_lat,
    payload ->> 'sr_location_long' AS sr_location_long,
    payload ->> 'sr_location' AS sr_location,
    payload ->> 'sr_location_lat_long' AS sr_location_lat_long,
    payload ->> 'sr_location_map_tile' AS sr_location_map_tile,
    payload ->> 'sr_location_map_page' AS sr_location_map_page,
    payload ->> 'sr_location_street_name' AS sr_location_street_name,
    payload ->> 'sr_location_street_number' AS sr_location_street_number,
    payload ->> 'sr_location_council_district' AS sr_location_council_district
FROM objects
