SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY
           clicks DESC, impressions DESC, date, page, country, search_appearance) AS row_no,
       * EXCLUDE (account_id), count(*) OVER (PARTITION BY account_id) >= 1000 AS truncated
FROM (SELECT account_id, date, page, country, search_appearance, {{search_sums}}
      FROM search_log WHERE {{this_year}} GROUP BY ALL)
QUALIFY row_no <= 1000
