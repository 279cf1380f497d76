SELECT request_id, created_date, month_created FROM @derived_columns(raw_requests)
