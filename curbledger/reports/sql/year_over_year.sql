WITH counts AS (
    SELECT type_desc, date_trunc('month', created_date)::DATE AS created_month, count(*) AS found
    FROM @curated_requests
    GROUP BY ALL
),
calendar AS (
    SELECT type_desc, unnest((
        SELECT generate_series(min(created_month), max(created_month), INTERVAL 1 MONTH) FROM counts
    ))::DATE AS created_month
    FROM (SELECT DISTINCT type_desc FROM counts)
)
SELECT
    type_desc,
    created_month,
    coalesce(found, 0) AS requests,
    lag(requests, 12) OVER in_order AS year_ago_requests,
    (requests - year_ago_requests) / nullif(year_ago_requests, 0) AS growth,
    (sum(requests) OVER (in_order ROWS 11 PRECEDING))::BIGINT AS trailing_requests
FROM calendar LEFT JOIN counts USING (type_desc, created_month)
WINDOW in_order AS (PARTITION BY type_desc ORDER BY created_month)
