WITH old_raw AS @latest_versions,
new_raw AS @merged_requests,
old_rows AS @curated(old_raw),
new_rows AS @curated(new_raw),
labelled AS (
    SELECT 'before' AS label, created_date FROM old_rows
    UNION ALL SELECT 'after', created_date FROM new_rows
    UNION ALL SELECT 'added', created_date FROM (FROM new_rows EXCEPT ALL FROM old_rows)
    UNION ALL SELECT 'removed', created_date FROM (FROM old_rows EXCEPT ALL FROM new_rows)
)
SELECT
    date_trunc('month', created_date)::DATE AS partition_month,
    count(*) FILTER (label = 'before') AS rows_before,
    count(*) FILTER (label = 'after') AS rows_after,
    count(*) FILTER (label = 'added') AS rows_added,
    count(*) FILTER (label = 'removed') AS rows_removed,
    rows_added + rows_removed > 0 AS rewritten
FROM labelled
GROUP BY partition_month
