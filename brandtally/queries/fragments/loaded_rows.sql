(-- The good records of every complete load, as fact rows.
 WITH items AS (
     SELECT * EXCLUDE (page), page->>'$.columnHeaders[*].name' AS headers,
            unnest(CASE WHEN source LIKE '%ads' THEN page->'$[*]' ELSE page->'$.rows[*]' END) AS item
     FROM {{pages}} WHERE source <> 'ga4'
 ), records AS (
     SELECT load_id, account_id, page_no, json_object(
         'date', try_strptime(named['date'], '%Y%m%d')::DATE,
         'campaign', named['sessionCampaignName'], 'channel', named['sessionDefaultChannelGroup'],
         'traffic_source', named['sessionSource'], 'medium', named['sessionMedium'],
         'landing_page', named['landingPagePlusQueryString'], 'page', named['pagePath'],
         'device', named['deviceCategory'], 'country', named['country'],
         'visitor_type', named['newVsReturning'], 'event', named['eventName'],
         'sessions', named['sessions'], 'users', named['totalUsers'],
         'conversions', named['keyEvents'], 'conversion_value', named['purchaseRevenue'],
         'engaged_sessions', named['engagedSessions'], 'new_users', named['newUsers'],
         'pageviews', named['screenPageViews'], 'events', named['eventCount'],
         'engagement_seconds', named['userEngagementDuration']) AS rec
     FROM {{web_records}} WHERE NOT overflow
     UNION ALL
     SELECT load_id, account_id, page_no, json_merge_patch(item, json_object(
         'date', item->>'$.keys[0]', 'dim1', item->>'$.keys[1]'))
     FROM items WHERE source = 'gsc'
     UNION ALL
     SELECT load_id, account_id, page_no, json_object(
         'date', named['day'], 'views', named['views'], 'likes', named['likes'],
         'watch_minutes', named['estimatedMinutesWatched'],
         'subscribers_gained', named['subscribersGained'])
     FROM (SELECT *, map(headers, item->>'$[*]') AS named FROM items WHERE source = 'youtube')
     UNION ALL
     SELECT load_id, account_id, page_no, json_object(
         'date', item->>'/segments.date', 'campaign_id', item->>'/campaign.id',
         'campaign', item->>'/campaign.name', 'impressions', item->>'/metrics.impressions',
         'clicks', item->>'/metrics.clicks', 'spend', (item->>'/metrics.cost_micros')::DOUBLE / 1e6,
         'conversions', item->>'/metrics.conversions',
         'conversion_value', item->>'/metrics.conversions_value')
     FROM items WHERE source = 'google_ads'
     UNION ALL
     SELECT load_id, account_id, page_no, json_merge_patch(item, json_object(
         'date', item->>'date_start', 'campaign', item->>'campaign_name',
         'conversions', coalesce(list_sum([
             TRY_CAST(a->>'value' AS DOUBLE) FOR a IN json_extract(item, '$.actions[*]')
             IF (a->>'action_type') IN ('purchase', 'lead', 'offsite_conversion.fb_pixel_purchase')
         ]), 0)))
     FROM items WHERE source = 'meta_ads'
 )
 SELECT load_id, page_no, TRY_CAST(rec->>'date' AS DATE) AS date, source, report, account_id,
        {{current_name}} AS account_name, {{typed_fields}}
 FROM records JOIN report_loads USING (load_id)
 LEFT JOIN account_settings USING (source, account_id)
 WHERE date BETWEEN date_from AND date_to AND {{metrics_are_valid}})
