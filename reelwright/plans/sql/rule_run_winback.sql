-- uses: clock, audience_winback, frequency_cap_blocks
SELECT user_id, rule_code, channel, (FROM clock) AS sent_at, top_genres,
       'alerting:' || rule_id || ':manual-1' AS idempotency_key
FROM audience_winback JOIN alert_rules ON rule_code = 'lapsed_viewers' AND msg_template.is_active
ANTI JOIN frequency_cap_blocks USING (rule_code, user_id)
QUALIFY row_number() OVER (ORDER BY user_id) <= max_users
