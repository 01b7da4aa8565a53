SELECT date, account_id, account_name, campaign_id, campaign,
       impressions, clicks, spend, conversions
FROM {{synced}} WHERE source = 'meta_ads' AND report = 'core' AND {{in_window}}
