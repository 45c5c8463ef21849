-- uses: access_log_parse
WITH RECURSIVE hits AS (
    SELECT DISTINCT line_id, split_part(uri, '?', 1) AS path, remote_addr, event_time,
           abs(epoch_us(event_time) - epoch_us(read_at)) <= 60000000 AS is_timely
    FROM access_log_parse JOIN container_logs USING (line_id)
    WHERE path IN ('/auth/login', '/auth/register')
), windows AS (
    SELECT path, remote_addr, min(event_time) AS window_start FROM hits WHERE is_timely GROUP BY ALL
    UNION ALL
    SELECT path, remote_addr, min(event_time)
    FROM windows JOIN hits USING (path, remote_addr)
    WHERE is_timely AND event_time >= window_start + INTERVAL 60 SECOND
    GROUP BY ALL
)
SELECT line_id, path, remote_addr, event_time, window_start,
       row_number() OVER (PARTITION BY path, remote_addr, window_start ORDER BY event_time, line_id) AS hit_no,
       CASE WHEN hit_no > 5 THEN 'refused' ELSE 'allowed' END AS verdict
FROM hits JOIN windows USING (path, remote_addr)
WHERE is_timely AND event_time >= window_start AND event_time < window_start + INTERVAL 60 SECOND
UNION ALL
SELECT line_id, path, remote_addr, event_time, NULL, NULL, 'untimely' FROM hits WHERE NOT is_timely
