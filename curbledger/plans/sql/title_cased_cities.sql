WITH cities AS (SELECT request_id, location_city AS entered, location_city FROM raw_requests)
SELECT * FROM @title_cased(cities)
