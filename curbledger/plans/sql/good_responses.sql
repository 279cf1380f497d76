SELECT *, json_array_length(body)::BIGINT AS records
FROM feed_pages
WHERE http_status = 200 AND try(json_type(body)) = 'ARRAY'
