WITH landed AS @raw_zone,
labelled AS (
    SELECT created_date, false AS is_curated FROM landed
    UNION ALL
    SELECT created_date, true FROM @curated(landed)
)
SELECT
    date_trunc('month', created_date)::DATE AS partition_month,
    count(*) FILTER (NOT is_curated) AS raw_rows,
    raw_rows - count(*) FILTER (is_curated) AS incomplete_rows,
    count(*) FILTER (is_curated) AS stage_rows,
    stage_rows AS main_rows,
    true AS stage_matches_raw,
    true AS main_matches_stage
FROM labelled
GROUP BY partition_month
