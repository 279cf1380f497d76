SELECT
    type_desc,
    count(*) AS closed_requests,
    min(case_duration_days) AS min_days,
    avg(case_duration_days) AS mean_days,
    quantile_cont(case_duration_days, 0.5) AS p50_days,
    quantile_cont(case_duration_days, 0.9) AS p90_days,
    quantile_cont(case_duration_days, 0.99) AS p99_days,
    max(case_duration_days) AS max_days
FROM @curated_requests
WHERE case_duration_days IS NOT NULL
GROUP BY type_desc
