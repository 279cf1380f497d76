WITH landed AS @raw_zone
SELECT *, date_trunc('month', created_date)::DATE AS partition_month FROM @curated(landed)
