WITH observed AS (
    SELECT
        method_received,
        coalesce(case_duration_days, age)::INTEGER AS duration_days,
        status_desc = 'Closed' AS closes,
        count(*) OVER (PARTITION BY method_received ORDER BY duration_days DESC) AS at_risk
    FROM @aged_requests
    WHERE case_duration_days >= 0 OR status_desc = 'Open'
)
SELECT
    method_received, duration_days, at_risk,
    count(*) AS closures,
    product(1 - closures / at_risk) OVER (PARTITION BY method_received ORDER BY duration_days)
        AS still_open_share
FROM observed
WHERE closes
GROUP BY method_received, duration_days, at_risk
