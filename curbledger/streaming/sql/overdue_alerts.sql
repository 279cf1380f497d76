WITH seen AS (
    SELECT *, coalesce(folded_status, status_desc) = 'Open' AS is_open
    FROM request_updates LEFT JOIN status_rules USING (status_desc)
    WHERE request_id IS NOT NULL AND status_desc IS NOT NULL
),
firsts AS (
    SELECT
        request_id,
        type_desc,
        delivered_at AS first_seen_at,
        delivered_at + INTERVAL 14 DAY AS due_at
    FROM seen
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY delivered_at, update_id) = 1
)
SELECT * FROM firsts
WHERE due_at < (SELECT max(delivered_at) FROM request_updates)
    AND NOT EXISTS (
        SELECT 1 FROM seen
        WHERE seen.request_id = firsts.request_id AND delivered_at <= due_at AND NOT is_open
    )
