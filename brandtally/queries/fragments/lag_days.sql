CASE WHEN source = 'gsc' THEN 3
     WHEN source IN ('ga4', 'youtube', 'google_ads', 'meta_ads') THEN 1 ELSE 2 END
