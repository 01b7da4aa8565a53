SELECT nullif(f.campaign, '') AS campaign, sum(spend) AS spend, date,
       nullif(f.account_name, '') AS account_name, sum(clicks)::BIGINT AS clicks
FROM {{core}} f WHERE source IN ('google_ads', 'meta_ads') AND {{this_year}}
GROUP BY f.campaign, date, f.account_name
