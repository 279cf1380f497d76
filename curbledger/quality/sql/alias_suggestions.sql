-- DuckDB measures edits in bytes, so each pair is first rewritten in a one-byte alphabet.
WITH cities AS (SELECT DISTINCT city, lower(trim(city, ' ')) AS name FROM zip_areas),
spellings AS (
    SELECT lower(trim(location_city, ' ')) AS spelling, count(*) AS row_count
    FROM raw_requests
    GROUP BY ALL
),
unknown AS (
    SELECT * FROM spellings
    WHERE spelling <> ''
        AND spelling NOT IN (SELECT name FROM cities)
        AND spelling NOT IN (SELECT lower(trim(spelling, ' ')) FROM city_aliases)
),
distances AS (
    SELECT spelling, city, levenshtein(
        array_to_string([chr(33 + strpos(name, c)::INTEGER) FOR c IN split(spelling, '')], ''),
        array_to_string([chr(33 + strpos(name, c)::INTEGER) FOR c IN split(name, '')], '')
    )::INTEGER AS edit_distance
    FROM unknown JOIN cities ON abs(length(spelling) - length(name)) <= 2
)
SELECT spelling, row_count, city AS suggested_city, edit_distance
FROM unknown LEFT JOIN (SELECT * FROM distances WHERE edit_distance <= 2) USING (spelling)
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY edit_distance, city) = 1
