-- uses: accepted_records
SELECT * FROM (
    SELECT topic, partition_no, offset_no, CASE WHEN body IS NULL THEN ['not_object'] ELSE list_filter([
        CASE WHEN topic = 'recommendations'
              AND ((body ->> '$.action') IN ('opened', 'clicked', 'dismissed')) IS NOT TRUE THEN 'bad_action' END,
        CASE WHEN (regexp_full_match(request_id, uuid) AND regexp_full_match(user_id, uuid)) IS NOT TRUE
               OR topic = 'views' AND regexp_full_match(body ->> '$.film_id', uuid) IS NOT TRUE
               OR topic = 'recommendations' AND NOT (regexp_full_match(body ->> '$.film_id', uuid)
                  AND regexp_full_match(body ->> '$.notification_message_id', uuid)) THEN 'bad_id' END,
        CASE WHEN topic = 'custom_events' AND (json_type(body, '$.payload') = 'OBJECT' AND length(regexp_replace(
                  regexp_replace(body ->> '$.payload', '[\x{10000}-\x{10FFFF}]', '\\uXXXX\\uXXXX', 'g'),
                  '[^\x00-\x7F]', '\\uXXXX', 'g')) <= 8132) IS NOT TRUE THEN 'bad_payload' END,
        CASE WHEN topic = 'views'
              AND regexp_full_match(body ->> '$.progress_seconds', '-?[0-9]+') IS NOT TRUE THEN 'bad_progress' END,
        CASE WHEN (CASE topic
                   WHEN 'clicks'
                       THEN json_type(body, '$.element_id') = 'VARCHAR' AND json_type(body, '$.page') = 'VARCHAR'
                   WHEN 'custom_events' THEN json_type(body, '$.event_type') = 'VARCHAR'
                   WHEN 'recommendations' THEN json_type(body, '$.rule_code') = 'VARCHAR'
                   ELSE true END) IS NOT TRUE THEN 'bad_text' END,
        CASE WHEN server_time IS NULL OR client_time IS NULL AND (body ->> '$.timestamp') IS NOT NULL
            THEN 'bad_time' END
    ], lambda reason: reason IS NOT NULL) END AS reasons
    FROM (SELECT *, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}' AS uuid FROM accepted_records)
)
WHERE len(reasons) > 0
