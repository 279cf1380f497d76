SELECT
    year,
    month,
    method_received,
    count(*) AS requests,
    count(*) FILTER (status_desc = 'Closed') AS closed_requests,
    avg(case_duration_days) AS mean_duration_days
FROM input_rows
GROUP BY ALL
