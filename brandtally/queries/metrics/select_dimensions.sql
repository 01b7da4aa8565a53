SELECT date, account_name, extras->>'channel' AS channel
FROM daily_facts WHERE source = 'ga4' AND report = 'landing_pages' AND {{in_window}}
