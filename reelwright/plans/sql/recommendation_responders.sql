SELECT count(DISTINCT user_id) AS responders, count(*) AS click_events
FROM user_events
WHERE event_type = 'recommendation' AND action = 'clicked'
