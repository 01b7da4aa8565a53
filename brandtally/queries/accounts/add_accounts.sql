WITH decided AS {{decided_requests}}, merged AS (
    SELECT source, account_id, label, owner FROM account_settings
    UNION ALL
    SELECT source, account_id, name, nullif(login, 'default') FROM decided WHERE outcome = 'added'
)
SELECT request_id, source, account_id, outcome, label, owner
FROM decided LEFT JOIN merged USING (source, account_id)
