WITH kept AS @complete_requests,
cells AS (
    UNPIVOT @title_cased(kept)
    ON request_id, status_desc, type_desc, method_received_desc, location_county,
        location_city, location_zip_code
    INTO NAME column_name VALUE entered
),
standardized AS @aliases_replaced(raw_requests)
SELECT
    'city' AS rule_set,
    column_name,
    entered AS input_value,
    city IS NOT NULL AS matched,
    coalesce(city, entered) AS output_value,
    count(*) AS row_count
FROM cells LEFT JOIN city_aliases ON spelling = entered
WHERE column_name = 'location_city' OR city IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT
    'status', 'status_desc', status_desc,
    folded_status IS NOT NULL, coalesce(folded_status, status_desc), count(*)
FROM standardized LEFT JOIN status_rules USING (status_desc)
GROUP BY ALL
UNION ALL
SELECT
    'channel', 'method_received_desc', method_received_desc,
    method_received IS NOT NULL, coalesce(method_received, 'other'), count(*)
FROM standardized LEFT JOIN channel_rules USING (method_received_desc)
GROUP BY ALL
