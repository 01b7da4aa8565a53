SELECT account_id, date, event, count(*) FILTER (in_time) AS events,
       count(*) FILTER (in_time AND {{is_conversion}}) AS conversions,
       coalesce(sum(revenue) FILTER (in_time), 0) AS revenue,
       count(*) FILTER (NOT in_time) AS too_late
FROM (SELECT *, received_at::DATE - date <= 30 AS in_time FROM {{events}}) GROUP BY ALL
