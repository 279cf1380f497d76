-- Complete rows with the city in title case and aliases replaced in every text column.
WITH complete AS @complete_rows
SELECT * REPLACE (
    coalesce(aliases[request_id], request_id) AS request_id,
    coalesce(aliases[status_desc], status_desc) AS status_desc,
    coalesce(aliases[type_desc], type_desc) AS type_desc,
    coalesce(aliases[method_received_desc], method_received_desc) AS method_received_desc,
    coalesce(aliases[location_county], location_county) AS location_county,
    coalesce(aliases[location_city], location_city) AS location_city,
    coalesce(aliases[location_zip_code], location_zip_code) AS location_zip_code
)
FROM (
    SELECT *, (SELECT map(list(spelling), list(city)) FROM city_aliases) AS aliases
    FROM @title_cased(complete)
)
