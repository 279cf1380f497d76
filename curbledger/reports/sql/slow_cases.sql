SELECT
    request_id, type_desc, created_date, case_duration_days,
    4 * quantile_cont(case_duration_days, 0.75) OVER of_type
        - 3 * quantile_cont(case_duration_days, 0.25) OVER of_type AS limit_days
FROM @curated_requests
WINDOW of_type AS (PARTITION BY type_desc)
QUALIFY case_duration_days > limit_days
