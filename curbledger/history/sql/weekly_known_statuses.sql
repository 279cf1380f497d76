WITH days AS (
    SELECT
        unnest(generate_series(
            min(delivered_at)::DATE + INTERVAL 4 HOUR, max(delivered_at), INTERVAL 1 DAY
        )) AS report_at,
        min(delivered_at) AS first_delivery
    FROM request_updates
),
known AS (
    SELECT report_at, status_desc
    FROM days JOIN request_updates ON delivered_at <= report_at
    WHERE isodow(report_at) = 7 AND report_at >= first_delivery AND request_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY report_at, request_id ORDER BY updated_date DESC NULLS LAST, update_id DESC
    )
)
SELECT report_at, coalesce(folded_status, status_desc) AS status, count(*) AS requests
FROM known LEFT JOIN status_rules USING (status_desc)
GROUP BY ALL
