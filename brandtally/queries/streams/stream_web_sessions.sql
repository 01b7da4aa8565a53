SELECT account_id, user_id, started_at, ended_at, landing_page, channel, events, conversions
FROM {{sessions}}
