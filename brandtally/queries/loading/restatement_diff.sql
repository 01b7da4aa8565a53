WITH o AS (SELECT source, account_id, campaign_id, date, {{ad_sums}} FROM {{core}} GROUP BY ALL),
n AS (SELECT source, account_id, campaign_id, date, {{ad_sums}} FROM {{synced}}
      WHERE report = 'core' GROUP BY ALL)
SELECT * FROM (
    SELECT coalesce(o.source, n.source) AS source,
           coalesce(o.account_id, n.account_id) AS account_id,
           coalesce(o.campaign_id, n.campaign_id) AS campaign_id,
           coalesce(o.date, n.date) AS date,
           CASE WHEN o.date IS NULL THEN 'added' WHEN n.date IS NULL THEN 'removed'
                WHEN o.clicks IS DISTINCT FROM n.clicks
                  OR round(o.spend, 7) IS DISTINCT FROM round(n.spend, 7)
                  OR round(o.conversions, 7) IS DISTINCT FROM round(n.conversions, 7)
                THEN 'restated' END AS change,
           o.clicks AS clicks_old, n.clicks AS clicks_new, o.spend AS spend_old,
           n.spend AS spend_new, o.conversions AS conversions_old, n.conversions AS conversions_new
    FROM o FULL JOIN n ON o.source = n.source AND o.account_id = n.account_id AND o.date = n.date
                      AND o.campaign_id IS NOT DISTINCT FROM n.campaign_id
) WHERE source IN ('google_ads', 'meta_ads') AND {{in_window}} AND change IS NOT NULL
