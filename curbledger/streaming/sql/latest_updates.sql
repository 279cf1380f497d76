SELECT
    * EXCLUDE (update_id, delivered_at),
    update_id,
    count(*) OVER (PARTITION BY request_id) AS deliveries
FROM request_updates
WHERE request_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id ORDER BY updated_date DESC NULLS LAST, update_id DESC
)
