SELECT account_id, date, {{ad_sums}} FROM {{core}}
WHERE source = 'google_ads' AND campaign = 'spring_push' AND {{this_year}} GROUP BY ALL
