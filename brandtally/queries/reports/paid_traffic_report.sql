WITH branded AS (
    SELECT *, lower(label) AS brand, date_trunc('month', date)::DATE AS month
    FROM {{core}} JOIN account_settings USING (source, account_id) WHERE label <> ''
), ads AS (
    SELECT brand, month, campaign, sum(clicks)::BIGINT AS clicks, sum(spend) AS spend,
           sum(conversions) AS ad_conversions
    FROM branded WHERE source IN ('google_ads', 'meta_ads') GROUP BY ALL
), web AS (
    SELECT brand, month, campaign, sum(sessions)::BIGINT AS sessions,
           sum(conversions) AS web_conversions, sum(conversion_value) AS revenue
    FROM branded WHERE source = 'ga4' AND campaign <> '' GROUP BY ALL
)
SELECT *, spend / nullif(sessions, 0) AS cost_per_session,
       revenue / nullif(spend, 0) AS return_on_spend
FROM ads LEFT JOIN web USING (brand, month, campaign)
