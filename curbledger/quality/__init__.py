"""Data quality checks for the feed, the extracts and the rule tables."""
