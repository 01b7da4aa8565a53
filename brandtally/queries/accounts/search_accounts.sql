SELECT term, asked.source, account_id, label,
       count(account_id) OVER (PARTITION BY term, asked.source) AS match_count,
       match_count = 1 AS resolved
FROM (SELECT term, unnest(['ga4', 'gsc']) AS source
      FROM unnest(['ZYXQUILLA', 'cycles', 'CAFÉ', '.example', 'nonesuch']) AS terms(term)) asked
LEFT JOIN account_settings s
  ON s.source = asked.source AND contains(lower(coalesce(label, account_id)), lower(term))
