WITH marks AS (
    SELECT status_desc, case_duration_days, unnest([
        ['headline'],
        ['requests_by_year', year::VARCHAR],
        ['requests_by_month', strftime(created_date, '%Y%m')],
        ['season', month],
        ['channels', method_received],
        ['channels_by_month', strftime(created_date, '%Y%m'), method_received],
        ['statuses', status_desc],
        ['types', type_desc],
        ['counties', location_county],
        ['cities', location_city],
        ['zip_codes', location_zip_code],
        ['map', CASE
            WHEN abs(location_lat) <= 90 AND abs(location_long) <= 180
                AND NOT (location_lat = 0 AND location_long = 0)
            THEN floor(location_lat * 128)::INTEGER || ':' || floor(location_long * 128)::INTEGER
        END]
    ]) AS mark
    FROM @curated_requests
)
SELECT
    mark[1] AS chart,
    mark[2] AS label,
    mark[3] AS series,
    count(*) AS requests,
    count(*) FILTER (status_desc = 'Open') AS open_requests,
    count(*) FILTER (status_desc = 'Closed') AS closed_requests,
    avg(case_duration_days) AS mean_duration_days
FROM marks
GROUP BY ALL
