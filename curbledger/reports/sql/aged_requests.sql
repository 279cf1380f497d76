SELECT *, (max(created_date) OVER ())::DATE - created_date::DATE AS age FROM @curated_requests
