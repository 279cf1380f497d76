WITH landed AS @typed_feed,
standardized AS @aliases_replaced(landed)
SELECT
    record_id,
    request_id, status_desc, type_desc, method_received, method_received_desc,
    created_date, month_created, month, year, status_date, case_duration_days,
    location_county, location_city, location_zip_code, location_lat, location_long
FROM @derived_columns(standardized)
