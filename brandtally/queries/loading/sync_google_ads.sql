SELECT date, account_id, account_name, campaign_id, campaign,
       impressions, clicks, spend, conversions, conversion_value
FROM {{synced}} WHERE source = 'google_ads' AND report = 'core' AND {{in_window}}
