SELECT account_id,
       row_number() OVER (
           PARTITION BY account_id ORDER BY sum(sessions) DESC NULLS LAST, landing_page) AS rank_no,
       landing_page, sum(sessions)::BIGINT AS sessions,
       sum(TRY_CAST(extras->>'new_users' AS DOUBLE)) AS new_users,
       round_even(10000 * sum(conversions::DECIMAL(18, 4)) / nullif(sum(sessions), 0), 0) / 10000
           AS conversion_rate
FROM (SELECT *, extras->>'landing_page' AS landing_page FROM daily_facts)
WHERE source = 'ga4' AND report = 'landing_pages' AND landing_page <> '(other)'
  AND date BETWEEN '2025-02-01' AND '2025-02-28'
GROUP BY account_id, landing_page QUALIFY rank_no <= 10
