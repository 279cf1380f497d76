SELECT * FROM raw_requests UNION ALL SELECT * FROM prior_requests
