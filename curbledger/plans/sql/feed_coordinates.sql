SELECT record_id, location_x, location_y, location_lat, location_long FROM @typed_feed
