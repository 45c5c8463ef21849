SELECT rule_code,
       row_number() OVER (
           PARTITION BY rule_id ORDER BY run.started_at DESC NULLS LAST, run.run_id NULLS LAST, position
       )::INTEGER AS recency,
       run.*
FROM (SELECT rule_id, rule_code, unnest(runs) AS run, generate_subscripts(runs, 1) AS position FROM alert_rules)
WHERE run IS NOT NULL
