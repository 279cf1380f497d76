-- Folds the status and adds the channel, calendar and duration columns.
SELECT
    request.* REPLACE (coalesce(folded_status, request.status_desc) AS status_desc),
    coalesce(channel_rules.method_received, 'other') AS method_received,
    strftime(created_date, '%Y%-m') AS month_created,
    monthname(created_date) AS month,
    year(created_date)::INTEGER AS year,
    CASE WHEN coalesce(folded_status, request.status_desc) = 'Closed'
        THEN (status_date::DATE - created_date::DATE)::INTEGER END AS case_duration_days
FROM input_rows AS request
LEFT JOIN status_rules ON status_rules.status_desc = request.status_desc
LEFT JOIN channel_rules ON channel_rules.method_received_desc = request.method_received_desc
