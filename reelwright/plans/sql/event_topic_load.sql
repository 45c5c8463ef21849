-- uses: accepted_records
SELECT request_id,
       CASE topic WHEN 'views' THEN 'view' WHEN 'clicks' THEN 'click'
                  WHEN 'custom_events' THEN 'custom' ELSE 'recommendation' END AS event_type,
       user_id, client_time, server_time,
       CASE WHEN topic IN ('views', 'recommendations') THEN body ->> '$.film_id' END AS film_id,
       CASE WHEN topic = 'views' AND regexp_full_match(body ->> '$.progress_seconds', '-?[0-9]+')
            THEN try_cast(body ->> '$.progress_seconds' AS INTEGER) END AS progress_seconds,
       CASE WHEN topic = 'clicks' THEN body ->> '$.element_id' END AS element_id,
       CASE WHEN topic = 'clicks' THEN body ->> '$.page' END AS page,
       CASE WHEN topic = 'custom_events' THEN body ->> '$.event_type' END AS custom_event_type,
       CASE WHEN topic = 'recommendations' THEN body ->> '$.rule_code' END AS rule_code,
       CASE WHEN topic = 'recommendations' THEN body ->> '$.notification_message_id' END AS notification_message_id,
       CASE WHEN topic = 'recommendations' THEN body ->> '$.action' END AS action,
       CASE WHEN topic = 'custom_events' THEN body ->> '$.payload' END AS payload
FROM accepted_records
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY request_id, topic ORDER BY appended_at DESC, partition_no DESC,
offset_no DESC) = 1
