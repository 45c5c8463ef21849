-- uses: clock, dispatch_log
SELECT dispatch_id, request_id, d.rule_code, d.user_id, sent_at,
       CASE WHEN request_id IS NULL THEN 'unanswered' ELSE 'clicked' END AS outcome, server_time AS clicked_at
FROM dispatch_log d
LEFT JOIN (FROM user_events WHERE event_type = 'recommendation' AND action = 'clicked') e
       ON e.user_id = d.user_id AND e.rule_code = d.rule_code
      AND server_time BETWEEN sent_at AND sent_at + INTERVAL 7 DAY
WHERE request_id IS NOT NULL OR sent_at + INTERVAL 7 DAY < (FROM clock)
