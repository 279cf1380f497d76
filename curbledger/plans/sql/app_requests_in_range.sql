SELECT * FROM @curated_requests
WHERE created_date >= TIMESTAMP '2023-01-15'
    AND created_date < TIMESTAMP '2023-07-01'
    AND method_received = 'app'
