SELECT
    row_number() OVER (ORDER BY record_id) - 1 AS record_offset,
    record_offset // 100000 * 100000 AS page_offset,
    record_id,
    payload
FROM feed_records
