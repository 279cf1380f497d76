SELECT * FROM @source_fields(feed_records)
