rec->>'campaign_id' AS campaign_id,
rec->>'campaign' AS campaign,
TRY_CAST(rec->>'impressions' AS DOUBLE)::BIGINT AS impressions,
TRY_CAST(rec->>'clicks' AS DOUBLE)::BIGINT AS clicks,
TRY_CAST(rec->>'spend' AS DOUBLE) AS spend,
TRY_CAST(rec->>'conversions' AS DOUBLE) AS conversions,
TRY_CAST(rec->>'conversion_value' AS DOUBLE) AS conversion_value,
TRY_CAST(rec->>'sessions' AS DOUBLE)::BIGINT AS sessions,
TRY_CAST(rec->>'users' AS DOUBLE)::BIGINT AS users,
rec::VARCHAR AS extras
