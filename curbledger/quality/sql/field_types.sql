WITH objects AS (SELECT * FROM feed_records WHERE try(json_type(payload)) = 'OBJECT'),
names AS (SELECT *, unnest(list_distinct(json_keys(payload))) AS field_name FROM objects),
members AS (SELECT *, lower(json_type(payload -> field_name)) AS kind FROM names),
declared AS (
    SELECT true AS is_declared, unnest([
        'sr_number', 'sr_status_desc', 'sr_type_desc', 'sr_method_received_desc',
        'sr_created_date', 'sr_status_date', 'sr_updated_date', 'sr_location_county',
        'sr_location_city', 'sr_location_zip_code', 'sr_location_x', 'sr_location_y',
        'sr_location_lat', 'sr_location_long', 'sr_location', 'sr_location_lat_long',
        'sr_location_map_tile', 'sr_location_map_page', 'sr_location_street_name',
        'sr_location_street_number', 'sr_location_council_district'
    ]) AS field_name
)
SELECT
    field_name,
    CASE
        WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
        WHEN kind = 'varchar' THEN 'string'
        ELSE coalesce(kind, 'absent')
    END AS value_type,
    count(record_id) AS records,
    count(record_id) / (SELECT greatest(count(*), 1) FROM objects) AS record_share,
    min(record_id) AS first_record_id,
    max(record_id) AS last_record_id,
    count(is_declared) > 0 AS is_declared
FROM members FULL JOIN declared USING (field_name)
GROUP BY 1, 2
