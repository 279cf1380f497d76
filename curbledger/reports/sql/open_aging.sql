SELECT
    type_desc,
    CASE
        WHEN age <= 7 THEN '0-7'
        WHEN age <= 30 THEN '8-30'
        WHEN age <= 90 THEN '31-90'
        WHEN age <= 365 THEN '91-365'
        ELSE '366+'
    END AS age_band,
    count(*) AS open_requests,
    avg(age) AS mean_age_days,
    first(request_id ORDER BY created_date, request_id) AS oldest_request_id
FROM @aged_requests
WHERE status_desc = 'Open'
GROUP BY ALL
