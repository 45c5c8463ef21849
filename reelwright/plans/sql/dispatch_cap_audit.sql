WITH intervals AS (
    SELECT rule_id, rule_code,
           floor(try_cast(try_cast(frequency_cap AS JSON) ->> '$.per_rule_per_user_days' AS DOUBLE)) AS days,
           CASE WHEN days >= 1 THEN days::INTEGER END AS cap_days
    FROM alert_rules
)
SELECT dispatch_id, user_id, rule_code, sent_at,
       row_number() OVER (PARTITION BY user_id, sent_at::DATE ORDER BY sent_at, dispatch_id) AS send_of_day,
       lag(sent_at) OVER (PARTITION BY user_id, rule_id ORDER BY sent_at, dispatch_id) AS previous_sent_at,
       cap_days,
       coalesce(previous_sent_at > sent_at - to_days(cap_days), false) AS broke_rule_cap,
       send_of_day > 3 AS broke_daily_cap
FROM dispatch_history LEFT JOIN intervals USING (rule_id)
QUALIFY broke_rule_cap OR broke_daily_cap
