SELECT account_id, extras->>'device' AS device, extras->>'position' AS position,
       sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
       round_even(10000 * sum(clicks) / nullif(sum(impressions), 0), 0) / 10000 AS ctr
FROM daily_facts WHERE source = 'gsc' AND report = 'devices' AND {{in_window}} GROUP BY ALL
