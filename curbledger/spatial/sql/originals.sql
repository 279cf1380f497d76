SELECT request_id, earlier_id AS original_id, gap_seconds
FROM (SELECT DISTINCT request_id FROM @curated_requests WHERE status_desc = 'Duplicate')
LEFT JOIN (
    SELECT * FROM @nearby_pairs WHERE status_desc = 'Duplicate' AND earlier_status <> 'Duplicate'
) USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY gap_seconds, earlier_id) = 1
