SELECT account_id, sum(TRY_CAST(extras->>'events' AS DOUBLE)) AS events,
       sum(conversions) AS conversions, sum(users)::BIGINT AS users
FROM daily_facts
WHERE source = 'ga4' AND report = 'events' AND {{in_window}} AND (extras->>'event') = 'form_submit'
GROUP BY ALL
