-- uses: clock
SELECT rule_code,
       CASE WHEN NOT is_enabled THEN 'disabled' WHEN status = 'invalid' THEN 'invalid'
           ELSE 'active' END AS effective_status,
       channel, msg_template.code AS template_code,
       (SELECT count(*) FROM dispatch_history h
        WHERE h.rule_id = r.rule_id AND sent_at > (FROM clock) - INTERVAL 24 HOUR) AS sent_last_24h
FROM alert_rules r
