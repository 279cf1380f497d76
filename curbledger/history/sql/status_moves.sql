WITH periods AS @status_periods,
moves AS (
    SELECT
        a.request_id,
        a.status AS from_status,
        b.status AS to_status,
        date_diff('microsecond', a.valid_from, a.valid_to) / 3.6e9 AS wait
    FROM periods AS a
    JOIN periods AS b ON a.request_id = b.request_id AND a.period_no + 1 = b.period_no
)
SELECT
    from_status,
    to_status,
    count(*) AS moves,
    count(DISTINCT request_id) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS from_share,
    avg(wait) AS mean_wait_hours,
    max(wait) AS max_wait_hours
FROM moves
GROUP BY from_status, to_status
