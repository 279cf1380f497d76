WITH counts AS (
    SELECT year, zip_code, count(*) AS found
    FROM @curated_requests LEFT JOIN zip_areas ON zip_code = location_zip_code
    GROUP BY ALL
),
area_years AS (
    SELECT unnest((SELECT list(DISTINCT year) FROM counts)) AS year, zip_code, residents
    FROM zip_areas
)
SELECT
    year, zip_code, residents,
    coalesce(found, 0) AS requests,
    CASE WHEN residents > 0 THEN 1000 * requests / residents END AS per_1000_residents
FROM area_years FULL JOIN counts USING (year, zip_code)
