-- uses: event_table_upsert, email_click_capture, dispatch_log, mart_rule_conversion
WITH clicks AS (
    SELECT rule_code, user_id FROM email_click_capture
    UNION
    SELECT rule_code, user_id FROM event_table_upsert ANTI JOIN email_click_capture USING (request_id)
    WHERE event_type = 'recommendation' AND action = 'clicked'
), converted AS (
    SELECT rule_code, count(*) AS users FROM clicks SEMI JOIN dispatch_log USING (rule_code, user_id) GROUP BY ALL
)
SELECT rule_code, sent_users, clicked_users AS clicked_before, coalesce(users, 0) AS clicked_after,
       floor(1000 * clicked_after / sent_users + 0.5) / 10 AS click_pct
FROM mart_rule_conversion LEFT JOIN converted USING (rule_code)
