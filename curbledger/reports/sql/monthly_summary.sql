WITH published AS @curated_requests
SELECT * FROM @month_and_channel_totals(published)
