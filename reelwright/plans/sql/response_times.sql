-- One duration per distinct JSON line that reports a served route.
SELECT container_name AS service, body ->> '$.route' AS route,
       try_cast(body ->> '$.duration_ms' AS DOUBLE) AS duration_ms
FROM (SELECT DISTINCT line_id, container_name,
             CASE WHEN json_valid(message) THEN message END AS body FROM container_logs)
WHERE json_type(body, '$.route') = 'VARCHAR' AND json_type(body, '$.duration_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
