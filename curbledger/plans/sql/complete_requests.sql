SELECT * FROM @complete_rows(raw_requests)
