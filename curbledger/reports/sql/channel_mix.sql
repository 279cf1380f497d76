SELECT
    year,
    type_desc,
    count(*) AS requests,
    avg((method_received = 'app')::INTEGER) AS app_share,
    avg((method_received = 'phone')::INTEGER) AS phone_share,
    avg((method_received = 'e-mail')::INTEGER) AS email_share,
    avg((method_received = 'web')::INTEGER) AS web_share,
    avg((method_received NOT IN ('app', 'phone', 'e-mail', 'web'))::INTEGER) AS other_share
FROM @curated_requests
GROUP BY ALL
