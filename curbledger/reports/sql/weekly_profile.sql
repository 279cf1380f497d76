WITH counts AS (
    SELECT
        method_received,
        (isodow(created_date) - 1) * 24 + hour(created_date) AS slot,
        count(*) AS found
    FROM @curated_requests
    GROUP BY ALL
),
slots AS (
    SELECT method_received, sum(found) AS total, unnest(range(168)) AS slot
    FROM counts
    GROUP BY method_received
)
SELECT
    method_received,
    (slot // 24 + 1)::INTEGER AS weekday,
    (slot % 24)::INTEGER AS hour_of_day,
    coalesce(found, 0) AS requests,
    requests / total AS channel_share
FROM slots LEFT JOIN counts USING (method_received, slot)
