-- uses: accepted_records
SELECT topic, batch_no, count(*) AS records, count(*) FILTER (NOT accepted) AS rejected, rejected > 1000 AS over_budget,
       bool_or(over_budget) OVER (PARTITION BY topic ORDER BY batch_no) AS paused
FROM (
    SELECT *, (row_number() OVER (PARTITION BY topic ORDER BY appended_at, partition_no, offset_no) - 1) // 200000 + 1
              AS batch_no
    FROM accepted_records
)
GROUP BY topic, batch_no
