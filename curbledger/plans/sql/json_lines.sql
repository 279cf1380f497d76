WITH lines AS (
    SELECT translate(payload, chr(13) || chr(10), '  ') AS payload, NULL::VARCHAR AS corrupt_line
    FROM feed_records
    WHERE regexp_matches(payload, '[^ \t\r\n]')
)
SELECT * EXCLUDE (corrupt_line), corrupt_line FROM @source_fields(lines)
UNION ALL BY NAME
SELECT payload AS corrupt_line FROM lines WHERE try(json_type(payload)) IS DISTINCT FROM 'OBJECT'
