(SELECT account_id, list(lower(term)) AS terms
 FROM (SELECT account_id, unnest(brand_terms) AS term FROM account_settings WHERE source = 'gsc')
 WHERE term IS NOT NULL GROUP BY ALL)
