SELECT line_id, f IS NOT NULL AS parsed, coalesce(try_strptime(f.time, '%d/%b/%Y:%H:%M:%S %z'), read_at) AS event_time,
       f.remote_addr, f.remote_user, f.method, f.uri, f.http_version, f.status::INTEGER AS status,
       f.body_bytes::BIGINT AS body_bytes, f.referer, f.user_agent, f.forwarded_for, f.request_id, f.limit_status
FROM (
    SELECT DISTINCT line_id, read_at,
           regexp_extract(
               message,
               '^([^ ]+) - ([^\[\]]*) \[([^\[\]]*)\] "([A-Za-z]+) ([^ "]+) HTTP/([0-9.]+)" ([0-9]{3}) ([0-9]{1,18})'
               || ' "([^"]*)" "([^"]*)" "([^"]*)" ([^ ]+) ([^ ]+)$',
               ['remote_addr', 'remote_user', 'time', 'method', 'uri', 'http_version', 'status', 'body_bytes',
                'referer', 'user_agent', 'forwarded_for', 'request_id', 'limit_status']) AS found,
           CASE WHEN found['uri'] <> '' THEN found END AS f
    FROM container_logs
    WHERE container_name = 'edge-proxy'
)
