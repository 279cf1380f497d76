SELECT * FROM @renamed_fields(feed_records)
