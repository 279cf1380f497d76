WITH latest AS @latest_updates,
published AS @curated(latest)
SELECT * FROM @month_and_channel_totals(published)
