WITH shapes AS (
    SELECT 'core' AS report, NULL AS dim1, NULL AS branded, * FROM search_log
    UNION ALL SELECT 'pages', page, NULL, * FROM search_log
    UNION ALL SELECT 'devices', device, NULL, * FROM search_log
    UNION ALL SELECT 'countries', country, NULL, * FROM search_log
    UNION ALL SELECT 'queries', query, {{query_is_branded}}, search_log.*
    FROM search_log LEFT JOIN {{site_terms}} USING (account_id) WHERE query IS NOT NULL
)
SELECT report, date, account_id, dim1, branded, {{search_sums}} FROM shapes GROUP BY ALL
