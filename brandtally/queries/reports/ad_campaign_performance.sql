SELECT source, account_id, campaign_id,
       last(campaign ORDER BY date, campaign) FILTER (campaign IS NOT NULL) AS campaign,
       min(date) AS first_date, max(date) AS latest_date, {{ad_sums}},
       round_even(10000 * sum(clicks) / nullif(sum(impressions), 0), 0) / 10000 AS ctr,
       sum(spend) / nullif(sum(conversions), 0) AS cost_per_conversion,
       sum(conversion_value) / nullif(sum(spend), 0) AS return_on_spend
FROM {{core}} WHERE source IN ('google_ads', 'meta_ads') GROUP BY ALL
