-- uses: clock, dispatch_log, event_table_upsert
WITH sends AS (
    SELECT DISTINCT refresh_no, rule_code, user_id
    FROM (SELECT *, unnest([1, 2, 3]) AS refresh_no FROM dispatch_log)
    WHERE refresh_no < 3 OR date_trunc('week', sent_at)::DATE + 7 > (FROM clock)::DATE - 90
), clicks AS (
    SELECT DISTINCT refresh_no, rule_code, user_id
    FROM (
        SELECT *, 1 AS refresh_no FROM user_events
        UNION ALL BY NAME
        SELECT *, unnest([2, 3]) AS refresh_no FROM event_table_upsert
    )
    WHERE event_type = 'recommendation' AND action = 'clicked'
)
SELECT refresh_no, rule_code, count(*) AS sent_users, count(clicks.user_id) AS clicked_users,
       floor(1000 * clicked_users / sent_users + 0.5) / 10 AS click_pct
FROM sends LEFT JOIN clicks USING (refresh_no, rule_code, user_id)
GROUP BY refresh_no, rule_code
