CASE WHEN source = 'youtube' THEN 'YouTube ' || account_id
     WHEN label <> '' THEN label
     WHEN source = 'ga4' THEN 'GA4 ' || account_id
     WHEN source = 'gsc' THEN account_id
     WHEN source = 'google_ads' THEN 'Google Ads ' || account_id
     WHEN source = 'meta_ads' THEN 'Meta ' || account_id END
