SELECT rule_code, list_filter([
    CASE WHEN (json_type(cap) = 'OBJECT' AND (json_keys(cap) = [] OR json_keys(cap) = ['per_rule_per_user_days']
               AND regexp_full_match(cap -> '$.per_rule_per_user_days', '[1-9][0-9]*(\.0+)?'))) IS NOT TRUE
                   THEN 'cap' END,
    CASE WHEN channel NOT IN ('email', 'ws') THEN 'channel' END,
    CASE WHEN NOT regexp_full_match(cron_expression, '\S+(\s+\S+){4}') THEN 'cron' END,
    CASE WHEN max_users < 1 THEN 'max_users' END,
    CASE WHEN contains(regexp_replace(code, '[;\s]+$', ''), ';') THEN 'sql_multiple' END,
    CASE WHEN NOT regexp_matches(code, '^\s*(select|with)\b') THEN 'sql_start' END,
    CASE WHEN NOT contains(code, 'user_id') THEN 'sql_user_id' END,
    CASE WHEN msg_template.is_active IS NOT TRUE THEN 'template' END
], lambda failure: failure IS NOT NULL) AS errors
FROM (
    SELECT *, try_cast(frequency_cap AS JSON) AS cap,
           lower(regexp_replace(regexp_replace(sql_query, '(?s)/\*.*?\*/', ' ', 'g'), '--[^\n]*', ' ', 'g')) AS code
    FROM alert_rules
)
