SELECT
    partition_month,
    count(*) AS requests,
    min(created_date) AS first_created,
    max(created_date) AS last_created
FROM @main_table
GROUP BY ALL
