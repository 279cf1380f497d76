"""Reports on curated requests.

Each report pre-aggregates the requests to counts before applying windows and joins. This avoids
data skew when one type, channel or location accounts for most of the rows.
"""
