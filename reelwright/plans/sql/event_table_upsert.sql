-- uses: event_topic_load, clock
SELECT arrived.*, (FROM clock) AS ingestion_time,
       CASE WHEN old.request_id IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM event_topic_load arrived
LEFT JOIN user_events old ON old.request_id = arrived.request_id AND old.event_type = arrived.event_type
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM user_events ANTI JOIN event_topic_load USING (request_id, event_type)
