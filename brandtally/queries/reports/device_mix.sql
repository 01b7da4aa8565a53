SELECT *, traffic / nullif(sum(traffic) OVER (PARTITION BY source, account_id), 0) AS share
FROM (SELECT source, account_id, lower(extras->>'device') AS device,
             coalesce(sum(if(source = 'ga4', sessions, clicks)), 0)::BIGINT AS traffic
      FROM daily_facts
      WHERE source || '/' || report IN ('ga4/audience', 'gsc/devices') AND {{in_window}}
      GROUP BY ALL)
