SELECT report, date, account_id, account_name,
       CASE report WHEN 'core' THEN campaign
                   WHEN 'channels' THEN extras->>'channel'
                   WHEN 'sources' THEN extras->>'traffic_source'
                   WHEN 'landing_pages' THEN extras->>'landing_page'
                   WHEN 'pages' THEN extras->>'page'
                   WHEN 'audience' THEN extras->>'device'
                   WHEN 'visitors' THEN extras->>'visitor_type'
                   WHEN 'events' THEN extras->>'event' END AS dim1,
       CASE report WHEN 'sources' THEN extras->>'medium'
                   WHEN 'landing_pages' THEN extras->>'channel'
                   WHEN 'audience' THEN extras->>'country' END AS dim2,
       sessions, users, conversions, conversion_value,
       TRY_CAST(extras->>'engaged_sessions' AS DOUBLE) AS engaged_sessions,
       TRY_CAST(extras->>'new_users' AS DOUBLE) AS new_users,
       TRY_CAST(extras->>'pageviews' AS DOUBLE) AS pageviews,
       TRY_CAST(extras->>'engagement_seconds' AS DOUBLE) AS engagement_seconds,
       TRY_CAST(extras->>'events' AS DOUBLE) AS events
FROM {{synced}} WHERE source = 'ga4' AND {{in_window}}
