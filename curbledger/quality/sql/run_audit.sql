WITH good AS MATERIALIZED @good_responses,
calls AS (
    SELECT
        page.run_id,
        count(*) AS responses,
        count(*) - count(records) AS bad_responses,
        count(DISTINCT page.page_offset) - count(DISTINCT good.page_offset) AS lost_pages,
        coalesce(bool_or(records < page.page_limit), false) AS reached_end
    FROM feed_pages AS page LEFT JOIN good USING (response_id)
    GROUP BY ALL
),
positions AS (
    SELECT run_id, place, count(*) AS fetches
    FROM (SELECT run_id, page_offset + unnest(range(records)) AS place FROM good)
    GROUP BY ALL
)
SELECT
    run_id, responses, bad_responses, lost_pages,
    count(place) AS covered_records,
    count(*) FILTER (fetches > 1) AS refetched_records,
    greatest(max(place) + 1, 0) - count(*) FILTER (place >= 0) AS missing_records,
    reached_end,
    reached_end AND lost_pages = 0 AND missing_records = 0 AS is_complete
FROM calls LEFT JOIN positions USING (run_id)
GROUP BY run_id, responses, bad_responses, lost_pages, reached_end
