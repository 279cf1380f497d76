SELECT request_id, status_desc AS entered, coalesce(folded_status, status_desc) AS status_desc
FROM raw_requests LEFT JOIN status_rules USING (status_desc)
