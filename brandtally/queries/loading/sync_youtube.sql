SELECT date, account_id, account_name,
       TRY_CAST(extras->>'views' AS DOUBLE) AS views,
       TRY_CAST(extras->>'likes' AS DOUBLE) AS likes,
       TRY_CAST(extras->>'watch_minutes' AS DOUBLE) AS watch_minutes,
       TRY_CAST(extras->>'subscribers_gained' AS DOUBLE) AS subscribers_gained
FROM {{synced}} WHERE source = 'youtube' AND report = 'core' AND {{in_window}}
