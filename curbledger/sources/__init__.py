"""Readers for paginated endpoints, JSON Lines files and Parquet zones."""
