(SELECT account_id, user_id, session_no, min(ts) AS started_at, max(ts) AS ended_at,
        first(page ORDER BY place) AS landing_page, first(campaign ORDER BY place) AS campaign,
        first(channel ORDER BY place) AS channel,
        first(traffic_source ORDER BY place) AS traffic_source,
        first(medium ORDER BY place) AS medium, first(device ORDER BY place) AS device,
        first(country ORDER BY place) AS country,
        count(*) AS events, count(*) FILTER (event = 'page_view') AS pageviews,
        count(*) FILTER ({{is_conversion}}) AS conversions,
        coalesce(sum(engagement_seconds), 0) AS engagement_seconds,
        coalesce(sum(revenue), 0) AS revenue,
        coalesce(sum(engagement_seconds), 0) >= 10 OR conversions > 0 OR pageviews >= 2 AS engaged
 FROM {{session_events}} GROUP BY account_id, user_id, session_no)
