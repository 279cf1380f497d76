WITH RECURSIVE pairs AS (SELECT * FROM @nearby_pairs WHERE gap_seconds <= 24 * 3600),
links AS MATERIALIZED (
    SELECT unnest([request_id, earlier_id]) AS here, unnest([earlier_id, request_id]) AS there
    FROM pairs
),
reached (request_id, origin) AS (
    SELECT request_id, request_id FROM @curated_requests
    UNION
    SELECT there, origin FROM reached JOIN links ON here = request_id WHERE origin < there
)
SELECT
    request_id,
    min(origin) AS incident_id,
    count(*) OVER (PARTITION BY min(origin)) AS incident_size
FROM reached
GROUP BY request_id
