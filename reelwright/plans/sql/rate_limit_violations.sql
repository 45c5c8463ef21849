-- uses: access_log_parse
WITH RECURSIVE hits AS (
    SELECT line_id, split_part(uri, '?', 1) AS path, remote_addr, event_time
    FROM access_log_parse
    WHERE path IN ('/auth/login', '/auth/register')
), windows AS (
    SELECT path, remote_addr, min(event_time) AS window_start FROM hits GROUP BY ALL
    UNION ALL
    SELECT path, remote_addr, min(event_time)
    FROM windows JOIN hits USING (path, remote_addr)
    WHERE event_time >= window_start + INTERVAL 60 SECOND
    GROUP BY ALL
)
SELECT line_id, path, remote_addr, window_start,
       row_number() OVER (PARTITION BY path, remote_addr, window_start ORDER BY event_time, line_id) AS hit_no,
       hit_no > 5 AS violation
FROM hits JOIN windows USING (path, remote_addr)
WHERE event_time >= window_start AND event_time < window_start + INTERVAL 60 SECOND
