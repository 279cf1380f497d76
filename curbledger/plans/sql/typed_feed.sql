SELECT * FROM @typed_payloads(feed_records)
