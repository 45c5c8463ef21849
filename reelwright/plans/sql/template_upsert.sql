SELECT *, count(*) OVER (PARTITION BY code) AS revisions
FROM (SELECT msg_template.* FROM notify_tasks UNION SELECT msg_template.* FROM alert_rules)
WHERE code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY code
    ORDER BY updated_at DESC NULLS LAST, subject DESC NULLS LAST, body DESC NULLS LAST,
             body_format DESC NULLS LAST, is_active DESC NULLS LAST
) = 1
