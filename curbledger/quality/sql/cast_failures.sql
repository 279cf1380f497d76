WITH texts AS @renamed_feed_fields,
typed AS @typed_feed
SELECT record_id, 'sr_created_date' AS field_name, texts.created_date AS bad_value,
    'time' AS expected
FROM texts JOIN typed USING (record_id)
WHERE texts.created_date IS NOT NULL AND typed.created_date IS NULL
UNION ALL
SELECT record_id, 'sr_status_date', texts.status_date, 'time'
FROM texts JOIN typed USING (record_id)
WHERE texts.status_date IS NOT NULL AND typed.status_date IS NULL
UNION ALL
SELECT record_id, 'sr_updated_date', texts.updated_date, 'time'
FROM texts JOIN typed USING (record_id)
WHERE texts.updated_date IS NOT NULL AND typed.updated_date IS NULL
UNION ALL
SELECT record_id, 'sr_location_x', texts.location_x, 'number'
FROM texts JOIN typed USING (record_id)
WHERE texts.location_x IS NOT NULL AND typed.location_x IS NULL
UNION ALL
SELECT record_id, 'sr_location_y', texts.location_y, 'number'
FROM texts JOIN typed USING (record_id)
WHERE texts.location_y IS NOT NULL AND typed.location_y IS NULL
UNION ALL
SELECT record_id, 'sr_location_lat', texts.location_lat, 'number'
FROM texts JOIN typed USING (record_id)
WHERE texts.location_lat IS NOT NULL AND typed.location_lat IS NULL
UNION ALL
SELECT record_id, 'sr_location_long', texts.location_long, 'number'
FROM texts JOIN typed USING (record_id)
WHERE texts.location_long IS NOT NULL AND typed.location_long IS NULL
