SELECT report, account_id, count(*) AS row_count, 31 - count(DISTINCT date) AS missing_days,
       sum(clicks)::BIGINT AS clicks, sum(conversions) AS conversions,
       sum(TRY_CAST(extras->>'sends' AS DOUBLE)) AS sends,
       sum(TRY_CAST(extras->>'opens' AS DOUBLE)) AS opens
FROM {{synced}} WHERE source = 'mailer' AND {{in_window}} GROUP BY ALL
