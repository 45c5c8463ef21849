-- uses: access_log_parse
SELECT line_id, container_name AS service,
       CASE WHEN parsed THEN 'access' WHEN json_type(body) = 'OBJECT' THEN 'json' ELSE 'text' END AS line_kind,
       coalesce(a.event_time, read_at) AS event_time, coalesce(a.event_time, read_at)::DATE AS log_date,
       CASE WHEN line_kind = 'json' AND json_type(body, '$.level') = 'VARCHAR' THEN body ->> '$.level' END AS log_level,
       status, body_bytes, coalesce(NOT parsed, false) AS parse_failed
FROM (SELECT DISTINCT *, CASE WHEN json_valid(message) THEN message END AS body FROM container_logs)
LEFT JOIN access_log_parse a USING (line_id)
