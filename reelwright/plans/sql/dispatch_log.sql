SELECT dispatch_id, rule_code, user_id, h.channel, sent_at
FROM dispatch_history h JOIN alert_rules USING (rule_id)
