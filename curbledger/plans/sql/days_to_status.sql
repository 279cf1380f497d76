SELECT
    request_id, created_date, status_date,
    (status_date::DATE - created_date::DATE)::INTEGER AS days
FROM raw_requests
