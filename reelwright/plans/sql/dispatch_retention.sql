-- uses: clock
SELECT date_trunc('week', sent_at)::DATE AS week_start, count(dispatch_id) AS rows_before,
       week_start + 7 <= any_value(as_of)::DATE - 90 AS dropped,
       CASE WHEN dropped THEN 0 ELSE rows_before END AS rows_after
FROM (
    SELECT sent_at, dispatch_id, (FROM clock) AS as_of FROM dispatch_history
    UNION ALL
    SELECT unnest([as_of, as_of + INTERVAL 7 DAY]), NULL, as_of FROM clock
)
GROUP BY week_start
