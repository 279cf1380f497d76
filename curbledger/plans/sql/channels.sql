SELECT request_id, method_received_desc, method_received FROM @derived_columns(raw_requests)
