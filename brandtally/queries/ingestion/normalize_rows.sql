SELECT * EXCLUDE (received_at, extras, valid),
       coalesce(array_to_string(list_sort([
           k FOR k IN json_keys(extras) IF (extras->>k) IS NOT NULL AND k NOT IN (
               'source', 'report', 'date', 'account_id', 'account_name', 'campaign_id', 'campaign',
               'impressions', 'clicks', 'spend', 'conversions', 'conversion_value', 'sessions',
               'users')
       ]), ','), '') AS extras_keys,
       extras->>'query' AS query, extras->>'note' AS note,
       TRY_CAST(extras->>'position' AS DOUBLE) AS position
FROM {{lines}} WHERE valid
