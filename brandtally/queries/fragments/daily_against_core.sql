(WITH daily AS (
     SELECT source, account_id, report, date,
            coalesce(sum(if(source = 'ga4', sessions, clicks)), 0)::BIGINT AS amount
     FROM {{facts}} GROUP BY ALL
 ), rules AS (
     SELECT 'ga4' AS source, unnest(['channels', 'landing_pages', 'audience', 'visitors']) AS rule
     UNION ALL SELECT 'gsc', unnest(['queries', 'devices', 'countries'])
 )
 SELECT source, account_id, rule AS report, date, bool_or(daily.report = rule) AS has_rows,
        sum(if(daily.report = 'core', amount, 0))::BIGINT AS core_amount,
        sum(if(daily.report = rule, amount, 0))::BIGINT AS report_amount
 FROM daily JOIN rules USING (source) GROUP BY source, account_id, rule, date)
