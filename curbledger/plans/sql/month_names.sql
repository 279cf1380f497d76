SELECT request_id, created_date, month FROM @derived_columns(raw_requests)
