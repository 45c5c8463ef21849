-- Every distinct record of the four event topics, with whether the load accepts it.
SELECT *, coalesce(request_id IS NOT NULL AND user_id IS NOT NULL
                   AND client_time IS NOT NULL AND server_time IS NOT NULL, false) AS accepted
FROM (
    SELECT *, body ->> '$.request_id' AS request_id, body ->> '$.user_id' AS user_id,
           try_cast(body ->> '$.timestamp' AS TIMESTAMPTZ) AS client_time,
           try_cast(body ->> '$.server_timestamp' AS TIMESTAMPTZ) AS server_time
    FROM (
        SELECT DISTINCT topic, partition_no, offset_no, appended_at,
               CASE WHEN json_valid(record_value) AND regexp_matches(record_value, '^\s*\{')
                   THEN record_value END AS body
        FROM topic_records
        WHERE topic IN ('views', 'clicks', 'custom_events', 'recommendations')
    )
)
