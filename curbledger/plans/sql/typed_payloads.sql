-- Each JSON object as a raw row, after the other columns of its input row.
WITH typed AS (
    SELECT
        COLUMNS(lambda name: NOT regexp_matches(name, '_(date|x|y|lat|long)$')),
        CASE WHEN regexp_full_match(
            COLUMNS('_date$'),
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d{1,3})?)?)?)?'
        ) THEN try_cast(
            COLUMNS('_date$') || if(length(COLUMNS('_date$')) = 13, ':00', '') AS TIMESTAMP
        ) END,
        CASE WHEN regexp_full_match(
            COLUMNS('_(x|y|lat|long)$'), 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        ) THEN try_cast(COLUMNS('_(x|y|lat|long)$') AS DOUBLE) END
    FROM @renamed_fields
)
SELECT
    COLUMNS('^(record_id|run_id|record_offset|response_id)$'),
    request_id, status_desc, type_desc, method_received_desc,
    created_date, status_date, updated_date,
    location_county, location_city, location_zip_code,
    location_x, location_y, location_lat, location_long
FROM typed
