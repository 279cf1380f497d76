SELECT * EXCLUDE (sr_location_street_number, sr_location_council_district)
FROM @feed_fields_without_address
