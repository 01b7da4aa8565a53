WITH records AS (
    SELECT *, from_json(extras->'actions', '[{"action_type": "VARCHAR", "value": "DOUBLE"}]') AS acts
    FROM {{loaded_rows}} WHERE source = 'meta_ads'
)
SELECT load_id, account_id, campaign_id, count(*) AS records,
       sum(conversions) AS default_conversions,
       coalesce(sum(list_sum([
           a.value FOR a IN acts IF a.action_type IN ('purchase', 'omni_purchase')])), 0) AS purchases,
       coalesce(sum(list_sum([
           a.value FOR a IN acts IF a.action_type = 'link_click'])), 0) AS link_clicks
FROM records GROUP BY ALL
