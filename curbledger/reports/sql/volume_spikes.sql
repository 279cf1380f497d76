WITH counts AS (
    SELECT type_desc, created_date::DATE AS created_day, count(*) AS requests
    FROM @curated_requests
    GROUP BY ALL
),
sums AS (
    SELECT
        today.*,
        coalesce(sum(past.requests), 0) AS total,
        28 * coalesce(sum(past.requests * past.requests), 0) - total * total AS scaled_variance,
        28 * today.requests - total AS scaled_excess
    FROM counts AS today
    LEFT JOIN counts AS past
        ON past.type_desc = today.type_desc
        AND past.created_day BETWEEN today.created_day - 28 AND today.created_day - 1
    GROUP BY today.type_desc, today.created_day, today.requests
)
SELECT
    type_desc, created_day, requests,
    CASE WHEN has_baseline THEN total / 28 END AS baseline_mean,
    CASE WHEN has_baseline THEN sqrt(scaled_variance) / 28 END AS baseline_stddev,
    has_baseline AND requests >= 5 AND scaled_excess > 0
        AND scaled_excess * scaled_excess > 9 * scaled_variance AS is_spike
FROM (SELECT *, created_day - 28 >= min(created_day) OVER () AS has_baseline FROM sums)
