-- Tests the JSON object `rec`, whose keys are the unified field names.
len(list_filter(json_extract_string(rec, ['impressions', 'clicks', 'sessions', 'users']),
                lambda v: NOT regexp_full_match(v, '[+-]?\d+(\.0*)?'))) = 0
AND len(list_filter(json_extract_string(rec, ['spend', 'conversions', 'conversion_value']),
                    lambda v: NOT regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)'))) = 0
