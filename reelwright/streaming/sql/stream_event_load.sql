-- uses: event_topic_load
SELECT * FROM event_topic_load
