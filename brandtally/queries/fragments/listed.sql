(WITH listings AS (SELECT *, TRY_CAST(payload AS JSON) AS page FROM directory_pages)
 SELECT DISTINCT login, source, account_id, coalesce(name, '') AS name,
                 coalesce(parent, '') AS parent
 FROM (
     SELECT login, source, split_part(entry->>'property', '/', -1) AS account_id,
            entry->>'displayName' AS name, summary->>'displayName' AS parent
     FROM (SELECT *, unnest(summary->'$.propertySummaries[*]') AS entry
           FROM (SELECT *, unnest(page->'$.accountSummaries[*]') AS summary
                 FROM listings WHERE source = 'ga4'))
     UNION ALL
     SELECT login, source, entry->>'siteUrl', entry->>'siteUrl', entry->>'permissionLevel'
     FROM (SELECT *, unnest(page->'$.siteEntry[*]') AS entry FROM listings WHERE source = 'gsc')
 ) WHERE account_id <> '')
