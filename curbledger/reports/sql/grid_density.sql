WITH by_type AS (
    SELECT
        zoom,
        floor(location_lat * pow(2, zoom))::INTEGER AS cell_row,
        floor(location_long * pow(2, zoom))::INTEGER AS cell_col,
        type_desc,
        count(*) AS found,
        count(*) FILTER (status_desc = 'Open') AS found_open
    FROM (SELECT *, unnest([4, 6, 8, 10]) AS zoom FROM @located_requests)
    GROUP BY ALL
)
SELECT
    zoom, cell_row, cell_col,
    sum(found)::BIGINT AS requests,
    sum(found_open)::BIGINT AS open_requests,
    first(type_desc ORDER BY found DESC, type_desc) AS top_type
FROM by_type
GROUP BY ALL
