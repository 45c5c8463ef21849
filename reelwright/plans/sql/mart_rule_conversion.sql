-- uses: dispatch_log
SELECT d.rule_code, count(DISTINCT d.user_id) AS sent_users, count(DISTINCT e.user_id) AS clicked_users,
       floor(1000 * clicked_users / sent_users + 0.5) / 10 AS click_pct
FROM dispatch_log d
LEFT JOIN user_events e
       ON e.user_id = d.user_id AND e.rule_code = d.rule_code AND event_type = 'recommendation' AND action = 'clicked'
GROUP BY d.rule_code
