WITH pages AS MATERIALIZED (
    SELECT *, list_distinct(json_keys(body -> 0)) AS names FROM @good_responses
)
SELECT
    response_id,
    records::INTEGER AS records,
    len(names)::INTEGER AS column_count,
    coalesce(array_to_string(list_sort(list_filter([
        'sr_number', 'sr_status_desc', 'sr_type_desc', 'sr_method_received_desc',
        'sr_created_date', 'sr_status_date', 'sr_updated_date', 'sr_location_county',
        'sr_location_city', 'sr_location_zip_code', 'sr_location_x', 'sr_location_y',
        'sr_location_lat', 'sr_location_long', 'sr_location', 'sr_location_lat_long',
        'sr_location_map_tile', 'sr_location_map_page', 'sr_location_street_name'
    ], lambda name: NOT list_contains(names, name))), ','), '') AS missing_required,
    coalesce(array_to_string(list_sort(list_filter([
        'sr_location_street_number', 'sr_location_council_district'
    ], lambda name: NOT list_contains(names, name))), ','), '') AS missing_optional,
    column_count >= 20 AND missing_required = '' AS accepted
FROM pages
WHERE records > 0
