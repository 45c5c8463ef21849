-- uses: response_times
SELECT service, route, count(*) AS samples, avg(duration_ms) AS mean_ms, quantile_cont(duration_ms, 0.5) AS median_ms,
       quantile_cont(duration_ms, 0.95) AS p95_ms, quantile_cont(duration_ms, 0.99) AS p99_ms,
       min(duration_ms) AS min_ms, max(duration_ms) AS max_ms
FROM response_times
GROUP BY ALL
