WITH spans AS (
    SELECT
        method_received,
        created_date::DATE AS first_day,
        CASE WHEN status_desc <> 'Open' THEN greatest(first_day, status_date::DATE) END AS last_day
    FROM @curated_requests
),
events AS (
    SELECT method_received, first_day AS calendar_day, 'start' AS kind FROM spans
    UNION ALL
    SELECT method_received, last_day, 'end' FROM spans WHERE last_day IS NOT NULL
    UNION ALL
    SELECT method_received, unnest((
        SELECT generate_series(min(first_day), max(greatest(first_day, last_day)), INTERVAL 1 DAY)
        FROM spans
    ))::DATE, 'none'
    FROM (SELECT DISTINCT method_received FROM spans)
)
SELECT
    method_received,
    calendar_day,
    count(*) FILTER (kind = 'start') AS started,
    count(*) FILTER (kind = 'end') AS ended,
    (sum(started - ended) OVER (PARTITION BY method_received ORDER BY calendar_day))::BIGINT
        AS backlog
FROM events
GROUP BY method_received, calendar_day
