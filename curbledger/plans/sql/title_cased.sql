SELECT * REPLACE (
    array_to_string(
        list_transform(string_split(location_city, ' '), lambda w: upper(w[1]) || lower(w[2:])),
        ' '
    ) AS location_city
)
FROM input_rows
