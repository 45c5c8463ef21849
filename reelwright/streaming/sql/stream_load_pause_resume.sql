-- uses: accepted_records
WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY topic ORDER BY offset_no, partition_no) - 1) // 200000 AS batch_no
    FROM accepted_records
), batches AS (
    SELECT topic, batch_no,
           bool_or(count(*) FILTER (NOT accepted) > CASE topic WHEN 'clicks' THEN 0 ELSE 1000 END)
               OVER (PARTITION BY topic ORDER BY batch_no) AS is_held
    FROM batched
    GROUP BY topic, batch_no
), staged AS (
    SELECT *, stage_no = 2 OR NOT is_held AS is_committed
    FROM batched JOIN batches USING (topic, batch_no), (VALUES (1), (2)) stages (stage_no)
), topics AS (
    SELECT stage_no, topic, NOT bool_and(is_committed) AS paused,
           count(DISTINCT request_id) FILTER (is_committed AND accepted) AS stored_events
    FROM staged
    GROUP BY ALL
)
SELECT stage_no, topic, partition_no, paused, max(offset_no) FILTER (is_committed) AS last_offset,
       count(*) FILTER (is_committed) AS records, count(*) FILTER (is_committed AND NOT accepted) AS rejected,
       stored_events
FROM staged JOIN topics USING (stage_no, topic)
GROUP BY ALL
