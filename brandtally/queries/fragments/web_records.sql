(SELECT * EXCLUDE (page, item),
        list_contains(item->>'$.dimensionValues[*].value', '(other)') AS overflow,
        map((page->>'$.dimensionHeaders[*].name') || (page->>'$.metricHeaders[*].name'),
            (item->>'$.dimensionValues[*].value') || (item->>'$.metricValues[*].value')) AS named
 FROM (SELECT * REPLACE (json_merge_patch(page, '{"rows": null}') AS page),
              unnest(page->'$.rows[*]') AS item
       FROM {{pages}} WHERE source = 'ga4'))
