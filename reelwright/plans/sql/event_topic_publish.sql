SELECT CASE event_type WHEN 'custom' THEN 'custom_events' ELSE event_type || 's' END AS topic,
       request_id, user_id AS record_key,
       row_number() OVER (PARTITION BY event_type, user_id ORDER BY server_time, request_id) AS sequence_no,
       json_merge_patch(
           CASE WHEN event_type = 'custom' AND payload IS NOT NULL
                THEN json_object('payload', coalesce(try_cast(payload AS JSON), to_json(payload))) ELSE '{}' END,
           json_object('request_id', request_id, 'user_id', user_id,
                       'timestamp', strftime(client_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'),
                       'server_timestamp', strftime(server_time, '%Y-%m-%dT%H:%M:%S.%f+00:00')),
           CASE event_type
               WHEN 'view' THEN json_object('film_id', film_id, 'progress_seconds', progress_seconds)
               WHEN 'click' THEN json_object('element_id', element_id, 'page', page)
               WHEN 'custom' THEN json_object('event_type', custom_event_type)
               ELSE json_object('rule_code', rule_code, 'notification_message_id', notification_message_id,
                                'action', action, 'film_id', film_id) END
       )::VARCHAR AS record_value
FROM user_events
WHERE event_type IN ('view', 'click', 'custom', 'recommendation')
