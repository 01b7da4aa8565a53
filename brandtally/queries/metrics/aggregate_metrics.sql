SELECT account_name, campaign, date, {{ad_sums}},
       row_number() OVER (ORDER BY account_name, campaign NULLS LAST, date) AS row_no
FROM {{core}}
WHERE source IN ('google_ads', 'meta_ads') AND date BETWEEN '2024-01-01' AND '2025-03-30'
GROUP BY account_name, campaign, date
