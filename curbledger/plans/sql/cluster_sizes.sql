SELECT partition_month, method_received, count(*) AS requests, true AS is_clustered
FROM @main_table
GROUP BY ALL
