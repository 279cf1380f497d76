SELECT * FROM @curated(raw_requests)
