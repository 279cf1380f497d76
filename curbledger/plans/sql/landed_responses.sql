WITH elements AS (
    SELECT
        run_id,
        page_offset + unnest(range(records)) AS record_offset,
        response_id,
        unnest(json_extract(body, '$[*]'))::VARCHAR AS payload
    FROM @good_responses
),
winners AS (
    SELECT * FROM elements
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, record_offset)
)
SELECT * FROM @typed_payloads(winners)
