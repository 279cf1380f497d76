"""Request version history: current records, upserts, extract diffs and status history."""
