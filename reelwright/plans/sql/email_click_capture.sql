-- uses: access_log_parse, url_parameters
SELECT digest[1:8] || '-' || digest[9:12] || '-5' || digest[14:16] || '-'
       || translate(digest[17], '0123456789abcdef', '89ab89ab89ab89ab') || digest[18:20] || '-'
           || digest[21:32] AS request_id,
       rule_code, run_id, user_id, 'clicked' AS action, event_time AS client_time,
       count(*) OVER (PARTITION BY digest) AS hits
FROM (
    SELECT line_id, event_time,
           max(value) FILTER (name = 'rule') AS rule_code,
           coalesce(max(value) FILTER (name = 'run'), '') AS run_id,
           max(value) FILTER (name = 'user') AS user_id,
           sha1(unhex('6ba7b8119dad11d180b400c04fd430c8')
               || encode(rule_code || ':' || run_id || ':' || user_id)) AS digest
    FROM access_log_parse JOIN url_parameters USING (line_id)
    WHERE method = 'GET' AND path = '/email/click'
    GROUP BY line_id, event_time
)
WHERE rule_code <> '' AND regexp_full_match(replace(user_id, '-', ''), '[0-9a-fA-F]{32}')
QUALIFY row_number() OVER (PARTITION BY digest ORDER BY event_time DESC, line_id DESC) = 1
