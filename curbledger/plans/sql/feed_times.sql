SELECT record_id, created_date, status_date, updated_date FROM @typed_feed
