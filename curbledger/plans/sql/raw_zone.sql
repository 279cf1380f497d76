SELECT * EXCLUDE (record_id) FROM @typed_feed
