SELECT * FROM input_rows
WHERE COLUMNS('^(request_id|.*_desc|.*_date|location_.*)$') IS NOT NULL
    AND NOT (isnan(location_x) OR isnan(location_y) OR isnan(location_lat) OR isnan(location_long))
