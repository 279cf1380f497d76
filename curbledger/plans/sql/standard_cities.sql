SELECT request_id, entered, coalesce(city, location_city) AS location_city
FROM @title_cased_cities LEFT JOIN city_aliases ON spelling = location_city
