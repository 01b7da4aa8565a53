SELECT date, account_id, extras->>'landing_page' AS landing_page, sum(sessions)::BIGINT AS sessions,
       sum(TRY_CAST(extras->>'new_users' AS DOUBLE)) AS new_users,
       DATE '2024-12-30' AS date_from, DATE '2025-03-30' AS date_to
FROM daily_facts
WHERE source = 'ga4' AND report = 'landing_pages' AND date BETWEEN '2024-12-30' AND '2025-03-30'
GROUP BY ALL
