SELECT request_id, created_date, year FROM @derived_columns(raw_requests)
