SELECT request_id, status_desc, case_duration_days FROM @derived_columns(raw_requests)
