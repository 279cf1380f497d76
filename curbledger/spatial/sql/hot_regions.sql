WITH RECURSIVE hot AS MATERIALIZED (
    SELECT
        [floor(location_lat * 256)::INTEGER, floor(location_long * 256)::INTEGER] AS cell,
        count(*) AS requests
    FROM @located_requests
    GROUP BY cell
    QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
),
links AS MATERIALIZED (
    SELECT cell AS here, [cell[1] + step // 3 - 1, cell[2] + step % 3 - 1]::INTEGER[] AS there
    FROM (SELECT cell, unnest(range(9)) AS step FROM hot)
    WHERE there IN (SELECT cell FROM hot)
),
reached (cell, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = cell
),
members AS (
    SELECT cell, requests, min(origin) AS region FROM hot JOIN reached USING (cell) GROUP BY ALL
)
SELECT
    cell[1] AS cell_row,
    cell[2] AS cell_col,
    requests,
    region[1] AS region_row,
    region[2] AS region_col,
    count(*) OVER (PARTITION BY region) AS region_cells,
    (sum(requests) OVER (PARTITION BY region))::BIGINT AS region_requests
FROM members
