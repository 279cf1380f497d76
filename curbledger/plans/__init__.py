"""ETL jobs that load the feed through the raw and stage zones into the main table."""
