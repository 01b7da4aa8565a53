SELECT row_number() OVER (ORDER BY pageviews DESC NULLS LAST, account_id, page) AS rank_no,
       account_id, page, pageviews,
       round_even(10000 * seconds / nullif(pageviews, 0), 0) / 10000 AS avg_engagement_time
FROM (SELECT account_id, extras->>'page' AS page,
             sum(TRY_CAST(extras->>'pageviews' AS DOUBLE)) AS pageviews,
             sum(TRY_CAST(extras->>'engagement_seconds' AS DOUBLE)) AS seconds
      FROM daily_facts WHERE source = 'ga4' AND report = 'pages' AND {{this_year}} GROUP BY ALL)
WHERE page <> '(other)' QUALIFY rank_no <= 100
