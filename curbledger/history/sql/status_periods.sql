WITH observations AS (
    SELECT request_id, updated_date, coalesce(folded_status, status_desc) AS status
    FROM request_updates LEFT JOIN status_rules USING (status_desc)
    WHERE request_id IS NOT NULL AND status_desc IS NOT NULL AND updated_date IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY request_id, updated_date)
),
starts AS (
    SELECT * FROM observations
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY request_id ORDER BY updated_date)
)
SELECT
    request_id,
    (row_number() OVER in_order)::INTEGER AS period_no,
    status,
    updated_date AS valid_from,
    lead(updated_date) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY request_id ORDER BY updated_date)
