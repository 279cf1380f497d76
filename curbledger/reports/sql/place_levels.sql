WITH places AS (
    SELECT
        (3 - bit_count(grouping(location_county, location_city, location_zip_code)))::INTEGER
            AS depth,
        location_county, location_city, location_zip_code,
        count(*) AS requests,
        count(*) FILTER (status_desc = 'Open') AS open_requests
    FROM @curated_requests
    GROUP BY ROLLUP (location_county, location_city, location_zip_code)
    HAVING count(*) > 0
)
SELECT place.*, place.requests / parent.requests AS parent_share
FROM places AS place
LEFT JOIN places AS parent
    ON parent.depth = place.depth - 1
    AND (parent.depth < 1 OR parent.location_county = place.location_county)
    AND (parent.depth < 2 OR parent.location_city = place.location_city)
