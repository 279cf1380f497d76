SELECT *, date_trunc('month', created_date)::DATE AS partition_month FROM @curated_requests
