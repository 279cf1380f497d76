SELECT * FROM @newest_rows(raw_requests)
