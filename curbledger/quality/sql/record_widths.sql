SELECT
    record_id,
    CASE WHEN try(json_type(payload)) = 'OBJECT'
        THEN list_unique(json_keys(payload))::INTEGER END AS key_count,
    coalesce(key_count >= 20, false) AS is_complete
FROM feed_records
