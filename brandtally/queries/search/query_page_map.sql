SELECT account_id, query, sum(p.clicks) OVER whole::BIGINT AS clicks,
       sum(p.impressions) OVER whole::BIGINT AS impressions, count(*) OVER whole AS pages,
       page AS best_page, p.clicks AS best_clicks,
       p.impressions / sum(p.impressions) OVER whole AS best_share, position AS best_position
FROM (SELECT account_id, query, page, {{search_sums}} FROM search_log
      WHERE query IS NOT NULL AND page IS NOT NULL GROUP BY ALL) p
WINDOW whole AS (PARTITION BY account_id, query)
QUALIFY row_number() OVER (
    PARTITION BY account_id, query ORDER BY p.clicks DESC, p.impressions DESC, page) = 1
