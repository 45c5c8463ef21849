-- uses: access_log_parse
SELECT event_time::DATE AS log_date, regexp_extract(split_part(uri, '?', 1), '^[^/]*/?[^/]*') AS area, limit_status,
       count(*) AS requests, count(*) FILTER (status = 429) AS throttled,
       count(DISTINCT remote_addr) FILTER (status = 429) AS throttled_clients
FROM access_log_parse
WHERE parsed
GROUP BY ALL
