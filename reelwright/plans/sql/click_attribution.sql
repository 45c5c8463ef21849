-- uses: dispatch_log
SELECT request_id, e.user_id, e.rule_code, dispatch_id, sent_at,
       (epoch_us(server_time) - epoch_us(sent_at)) // 1000000 AS delay_seconds
FROM user_events e
LEFT JOIN dispatch_log d ON d.user_id = e.user_id AND d.rule_code = e.rule_code AND sent_at <= server_time
WHERE event_type = 'recommendation' AND action = 'clicked'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sent_at DESC, dispatch_id DESC) = 1
