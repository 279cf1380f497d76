SELECT
    time_bucket(INTERVAL 6 HOUR, created_date) - to_hours(hours_back) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    type_desc,
    count(DISTINCT request_id) AS requests
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM request_updates)
WHERE request_id IS NOT NULL AND type_desc IS NOT NULL AND created_date IS NOT NULL
GROUP BY window_start, type_desc
