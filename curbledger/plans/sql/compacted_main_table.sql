SELECT *, ceil(count(*) OVER (PARTITION BY partition_month) / 100000)::INT AS month_files
FROM @main_table
