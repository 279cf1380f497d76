SELECT * FROM @curated_requests
WHERE abs(location_lat) <= 90 AND abs(location_long) <= 180
    AND NOT (location_lat = 0 AND location_long = 0)
