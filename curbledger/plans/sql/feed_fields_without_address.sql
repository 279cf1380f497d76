SELECT * EXCLUDE (
    sr_location, sr_location_lat_long, sr_location_map_tile, sr_location_map_page,
    sr_location_street_name
)
FROM @feed_fields
