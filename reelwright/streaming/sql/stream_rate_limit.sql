-- uses: rate_limit_violations
SELECT path, remote_addr, window_start, count(*) AS hits, count(*) - 5 AS violations
FROM rate_limit_violations
GROUP BY ALL
HAVING count(*) > 5
