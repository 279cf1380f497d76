-- Rows of one type within 100 meters, the second created at most 72 hours before the first.
WITH points AS @located_requests
SELECT
    a.request_id,
    a.status_desc,
    b.request_id AS earlier_id,
    b.status_desc AS earlier_status,
    date_diff('microsecond', b.created_date, a.created_date) / 1e6 AS gap_seconds
FROM (SELECT *, created_date::DATE - unnest([0, 1, 2, 3]) AS earlier_day FROM points) AS a
JOIN points AS b ON a.type_desc = b.type_desc AND a.earlier_day = b.created_date::DATE
WHERE a.request_id <> b.request_id
    AND gap_seconds BETWEEN 0 AND 72 * 3600
    AND 2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(a.location_lat - b.location_lat) / 2), 2)
        + cos(radians(a.location_lat)) * cos(radians(b.location_lat))
        * pow(sin(radians(a.location_long - b.location_long) / 2), 2)
    ))) <= 100
