-- uses: clock
WITH intervals AS (
    SELECT rule_id, rule_code,
           floor(try_cast(try_cast(frequency_cap AS JSON) ->> '$.per_rule_per_user_days' AS DOUBLE)) AS days,
           CASE WHEN days >= 1 THEN days::INTEGER END AS cap_days
    FROM alert_rules
)
SELECT rule_code, user_id, cap_days,
       count(*) FILTER (h.rule_id = i.rule_id AND sent_at > as_of - to_days(cap_days)) > 0 AS by_rule_cap,
       count(*) FILTER (sent_at >= date_trunc('day', as_of)) >= 3 AS by_daily_cap
FROM (SELECT *, (FROM clock) AS as_of FROM dispatch_history) h
JOIN intervals i ON h.rule_id = i.rule_id OR sent_at >= date_trunc('day', as_of)
GROUP BY rule_code, user_id, cap_days
HAVING by_rule_cap OR by_daily_cap
