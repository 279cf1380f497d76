WITH cutoffs AS (
    SELECT
        delivered_at,
        max(max(updated_date)) OVER (
            ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 72 HOUR AS cutoff
    FROM request_updates
    GROUP BY delivered_at
)
SELECT
    delivered_at,
    cutoff,
    count(*) AS delivered_rows,
    count(*) FILTER (updated_date < cutoff) AS late_rows,
    count(*) - count(updated_date) AS undated_rows
FROM request_updates JOIN cutoffs USING (delivered_at)
GROUP BY ALL
