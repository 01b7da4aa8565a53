count(*) FILTER (clicked) AS clicks, count(*) AS impressions,
count(*) FILTER (clicked) / count(*) AS ctr, avg(position) AS position
