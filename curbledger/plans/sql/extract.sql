SELECT * FROM raw_requests
